-- Per cleaned district and round: rows, rows with production and all three uses present,
-- rows whose sold + consumed + processed milk exceeds production by more than 0.01 litres,
-- their share and the litres by which they exceed it. NaN counts as missing.
WITH rows AS (
  SELECT CASE
           WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
           WHEN regexp_matches(dzongkhag, '^[0-9.]+$') THEN 'unknown'
           WHEN dzongkhag = 'Monggar' THEN 'Mongar'
           WHEN dzongkhag = 'Pema Gatshel' THEN 'Pemagatshel'
           WHEN dzongkhag = 'Trashi Yangtse' THEN 'Trashiyangtse'
           WHEN dzongkhag = 'Lhuentse' THEN 'Lhuntse'
           ELSE dzongkhag END AS dzongkhag,
         year,
         CASE WHEN isnan(qty_prod_milk::DOUBLE) THEN NULL ELSE qty_prod_milk::DOUBLE END AS p,
         CASE WHEN isnan(qty_sold_milk::DOUBLE) THEN NULL ELSE qty_sold_milk::DOUBLE END AS s,
         CASE WHEN isnan(qty_consumed_milk::DOUBLE) THEN NULL ELSE qty_consumed_milk::DOUBLE END AS c,
         CASE WHEN isnan(qty_processed_milk::DOUBLE) THEN NULL ELSE qty_processed_milk::DOUBLE END AS r
  FROM merged_survey
), flagged AS (
  SELECT *, (p IS NOT NULL AND s IS NOT NULL AND c IS NOT NULL AND r IS NOT NULL) AS checked,
         coalesce(s + c + r > p + 0.01, false) AS over
  FROM rows
)
SELECT dzongkhag, year, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE checked)::BIGINT AS n_checked,
       count(*) FILTER (WHERE over)::BIGINT AS n_over,
       CASE WHEN count(*) FILTER (WHERE checked) > 0
            THEN (count(*) FILTER (WHERE over)) / (count(*) FILTER (WHERE checked)) END AS share,
       coalesce(sum(((s + c + r) - p)::DECIMAL(38, 6)) FILTER (WHERE over), 0)::DOUBLE AS excess_litres
FROM flagged GROUP BY dzongkhag, year
