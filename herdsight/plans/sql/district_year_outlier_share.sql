-- Per cleaned district and round: rows, rows with a milk production value, rows outside the
-- whole-table interquartile fences of milk production, and their share.
WITH v AS (
  SELECT qty_prod_milk::DOUBLE AS v FROM merged_survey WHERE qty_prod_milk IS NOT NULL AND NOT isnan(qty_prod_milk)
), ranked AS (
  SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM v
), q AS (
  SELECT max(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q1, max(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
  FROM ranked
), rows AS (
  SELECT CASE
           WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
           WHEN regexp_matches(dzongkhag, '^[0-9.]+$') THEN 'unknown'
           WHEN dzongkhag = 'Monggar' THEN 'Mongar'
           WHEN dzongkhag = 'Pema Gatshel' THEN 'Pemagatshel'
           WHEN dzongkhag = 'Trashi Yangtse' THEN 'Trashiyangtse'
           WHEN dzongkhag = 'Lhuentse' THEN 'Lhuntse'
           ELSE dzongkhag END AS dzongkhag,
         year,
         CASE WHEN isnan(qty_prod_milk::DOUBLE) THEN NULL ELSE qty_prod_milk::DOUBLE END AS v
  FROM merged_survey
), agg AS (
  SELECT dzongkhag, year, count(*)::BIGINT AS n_rows, count(v)::BIGINT AS n_values,
         count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outside
  FROM rows, q GROUP BY dzongkhag, year
)
SELECT dzongkhag, year, n_rows, n_values, n_outside,
       CASE WHEN n_values > 0 THEN n_outside / n_values END AS share
FROM agg
