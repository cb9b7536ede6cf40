-- Mean of every numeric measure over its non-null, non-NaN values; NULL when it has none.
WITH nums AS (
  SELECT COLUMNS(lambda c: c NOT IN ('interview_key', 'assignment_id', 'interview_start', 'dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks'))::DOUBLE FROM merged_survey
), long AS (
  SELECT * FROM nums UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
)
SELECT "column",
       count(v) FILTER (WHERE NOT isnan(v))::BIGINT AS n_values,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean
FROM long GROUP BY "column"
