-- Per cleaned district and year: rows, and milk produced, sold and consumed after gaps take
-- the whole-table mean and values are rounded to two places.
WITH m AS (
  SELECT avg(qty_prod_milk) FILTER (WHERE NOT isnan(qty_prod_milk)) AS prod,
         avg(qty_sold_milk) FILTER (WHERE NOT isnan(qty_sold_milk)) AS sold,
         avg(qty_consumed_milk) FILTER (WHERE NOT isnan(qty_consumed_milk)) AS cons
  FROM merged_survey
), clean AS (
  SELECT CASE
           WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
           WHEN regexp_matches(dzongkhag, '^[0-9.]+$') THEN 'unknown'
           WHEN dzongkhag = 'Monggar' THEN 'Mongar'
           WHEN dzongkhag = 'Pema Gatshel' THEN 'Pemagatshel'
           WHEN dzongkhag = 'Trashi Yangtse' THEN 'Trashiyangtse'
           WHEN dzongkhag = 'Lhuentse' THEN 'Lhuntse'
           ELSE dzongkhag END AS dzongkhag,
         year,
         round(coalesce(CASE WHEN isnan(qty_prod_milk) THEN NULL ELSE qty_prod_milk END, m.prod), 2) AS qty_prod_milk,
         round(coalesce(CASE WHEN isnan(qty_sold_milk) THEN NULL ELSE qty_sold_milk END, m.sold), 2) AS qty_sold_milk,
         round(coalesce(CASE WHEN isnan(qty_consumed_milk) THEN NULL ELSE qty_consumed_milk END, m.cons), 2) AS qty_consumed_milk
  FROM merged_survey, m
)
SELECT dzongkhag, year, count(*)::BIGINT AS n_rows,
       coalesce(sum(qty_prod_milk::DECIMAL(38, 6)), 0)::DOUBLE AS qty_prod_milk,
       coalesce(sum(qty_sold_milk::DECIMAL(38, 6)), 0)::DOUBLE AS qty_sold_milk,
       coalesce(sum(qty_consumed_milk::DECIMAL(38, 6)), 0)::DOUBLE AS qty_consumed_milk
FROM clean GROUP BY dzongkhag, year
