-- Cleaned district values that are neither listed nor unknown, with their row counts.
WITH clean AS (
  SELECT CASE WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
              WHEN regexp_full_match(dzongkhag, '[0-9.]+') THEN 'unknown'
              WHEN dzongkhag = 'Monggar' THEN 'Mongar'
              WHEN dzongkhag = 'Pema Gatshel' THEN 'Pemagatshel'
              WHEN dzongkhag = 'Trashi Yangtse' THEN 'Trashiyangtse'
              WHEN dzongkhag = 'Lhuentse' THEN 'Lhuntse'
              ELSE dzongkhag END AS dzongkhag
  FROM merged_survey
)
SELECT dzongkhag, count(*)::BIGINT AS n_rows
FROM clean
WHERE dzongkhag <> 'unknown' AND dzongkhag NOT IN (SELECT district_name FROM districts)
GROUP BY dzongkhag
