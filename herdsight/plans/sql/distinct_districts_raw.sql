-- Distinct district spellings once missing and numeric values are marked unknown.
SELECT DISTINCT
  CASE WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
       WHEN regexp_full_match(dzongkhag, '[0-9.]+') THEN 'unknown'
       ELSE dzongkhag END AS dzongkhag
FROM merged_survey
