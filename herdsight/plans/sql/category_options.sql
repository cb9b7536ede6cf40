-- Distinct cleaned districts in code point order, numbered from 1.
WITH d AS (
  SELECT DISTINCT CASE
           WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
           WHEN regexp_matches(dzongkhag, '^[0-9.]+$') THEN 'unknown'
           WHEN dzongkhag = 'Monggar' THEN 'Mongar'
           WHEN dzongkhag = 'Pema Gatshel' THEN 'Pemagatshel'
           WHEN dzongkhag = 'Trashi Yangtse' THEN 'Trashiyangtse'
           WHEN dzongkhag = 'Lhuentse' THEN 'Lhuntse'
           ELSE dzongkhag END AS dzongkhag
  FROM merged_survey
)
SELECT row_number() OVER (ORDER BY dzongkhag)::INTEGER AS position, dzongkhag
FROM d WHERE dzongkhag IS NOT NULL
