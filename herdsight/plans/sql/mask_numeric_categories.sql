-- Every text category but the interview key: a value made only of digits and dots becomes
-- 'unknown'; NULL and every other value stay.
WITH categories AS (
  SELECT interview_key, year, COLUMNS(lambda c: c IN ('dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks')) FROM merged_survey
)
SELECT interview_key, year,
       CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE (interview_key, year)), '[0-9.]+') THEN 'unknown'
            ELSE COLUMNS(* EXCLUDE (interview_key, year)) END
FROM categories
