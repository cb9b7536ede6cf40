-- Exact discrete quartiles, interquartile fences and the number of values strictly outside
-- them, for every numeric measure of the raw merged table with at least one value.
WITH long AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ('interview_key', 'assignment_id', 'interview_start', 'dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks'))::DOUBLE FROM merged_survey)
  ON COLUMNS(*) INTO NAME "column" VALUE v
), ranked AS (
  SELECT "column", v,
         row_number() OVER (PARTITION BY "column" ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY "column") AS n
  FROM long WHERE NOT isnan(v)
), q AS (
  SELECT "column",
         max(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q1,
         max(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
  FROM ranked GROUP BY "column"
), f AS (
  SELECT "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
)
SELECT f."column", f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE r.v < f.lower OR r.v > f.upper)::BIGINT AS n_outliers
FROM f JOIN ranked r ON r."column" = f."column"
GROUP BY f."column", f.q1, f.q3, f.lower, f.upper
