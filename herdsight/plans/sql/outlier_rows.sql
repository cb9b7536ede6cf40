-- Rows whose raw milk production lies strictly outside its interquartile fences.
WITH v AS (
  SELECT qty_prod_milk AS v FROM merged_survey WHERE qty_prod_milk IS NOT NULL AND NOT isnan(qty_prod_milk)
), ranked AS (
  SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM v
), q AS (
  SELECT max(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q1, max(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
  FROM ranked
)
SELECT interview_key, year, qty_prod_milk
FROM merged_survey, q
WHERE qty_prod_milk < q1 - 1.5 * (q3 - q1) OR qty_prod_milk > q3 + 1.5 * (q3 - q1)
