-- Deaths per cleaned district and death column, in long form. Death counts are whole
-- numbers, so a gap takes the whole-table mean truncated toward zero.
WITH counts AS (
  SELECT CASE
           WHEN dzongkhag IS NULL OR dzongkhag IN ('', 'null') THEN 'unknown'
           WHEN regexp_matches(dzongkhag, '^[0-9.]+$') THEN 'unknown'
           WHEN dzongkhag = 'Monggar' THEN 'Mongar'
           WHEN dzongkhag = 'Pema Gatshel' THEN 'Pemagatshel'
           WHEN dzongkhag = 'Trashi Yangtse' THEN 'Trashiyangtse'
           WHEN dzongkhag = 'Lhuentse' THEN 'Lhuntse'
           ELSE dzongkhag END AS dzongkhag,
         COLUMNS(lambda c: starts_with(c, 'no_death_') AND c <> 'no_death_zo')
  FROM merged_survey
), long AS (
  SELECT * FROM counts UNPIVOT INCLUDE NULLS (v FOR livestock_type IN (COLUMNS(* EXCLUDE (dzongkhag))))
), fill AS (
  SELECT livestock_type, trunc(avg(v))::BIGINT AS mean_fill FROM long GROUP BY livestock_type
)
SELECT dzongkhag, livestock_type, coalesce(sum(coalesce(v, mean_fill)), 0)::BIGINT AS deaths
FROM long JOIN fill USING (livestock_type)
GROUP BY dzongkhag, livestock_type
