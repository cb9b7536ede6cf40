-- Exact discrete quartiles of every numeric measure: the ceil(0.25 n)-th and
-- ceil(0.75 n)-th of its n non-null, non-NaN values.
WITH long AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ('interview_key', 'assignment_id', 'interview_start', 'dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks'))::DOUBLE FROM merged_survey)
  ON COLUMNS(*) INTO NAME "column" VALUE v
), ranked AS (
  SELECT "column", v,
         row_number() OVER (PARTITION BY "column" ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY "column") AS n
  FROM long WHERE NOT isnan(v)
)
SELECT "column", any_value(n)::BIGINT AS n_values,
       max(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q1,
       max(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
FROM ranked GROUP BY "column"
