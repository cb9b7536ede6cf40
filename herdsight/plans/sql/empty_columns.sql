-- Columns of the merged table that are missing in every row: NULL, '' or exactly 'null' for
-- text, NULL or NaN for numbers, NULL for the interview start time.
WITH texts AS (
  SELECT COLUMNS(lambda c: c IN ('interview_key', 'dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks'))
  FROM merged_survey
), numbers AS (
  SELECT COLUMNS(lambda c: c NOT IN ('interview_key', 'dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks', 'interview_start'))::DOUBLE
  FROM merged_survey
), missing AS (
  SELECT "column", count(*) FILTER (WHERE v IS NULL OR v IN ('', 'null')) AS n
  FROM texts UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*))) GROUP BY "column"
  UNION ALL
  SELECT "column", count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n
  FROM numbers UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*))) GROUP BY "column"
  UNION ALL
  SELECT 'interview_start' AS "column", count(*) FILTER (WHERE interview_start IS NULL) AS n
  FROM merged_survey
)
SELECT "column", n::BIGINT AS n_missing, (SELECT count(*) FROM merged_survey)::BIGINT AS n_rows
FROM missing
WHERE n = (SELECT count(*) FROM merged_survey)
