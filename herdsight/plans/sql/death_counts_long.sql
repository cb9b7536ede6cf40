-- Raw death counts, one row per merged row and death column, NULL counts kept.
WITH counts AS (
  SELECT interview_key, year, dzongkhag,
         COLUMNS(lambda c: starts_with(c, 'no_death_') AND c <> 'no_death_zo')
  FROM merged_survey
)
SELECT interview_key, year, dzongkhag, animal, deaths::BIGINT AS deaths
FROM counts UNPIVOT INCLUDE NULLS (deaths FOR animal IN (COLUMNS(* EXCLUDE (interview_key, year, dzongkhag))))
