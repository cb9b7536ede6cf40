-- Every text category but the interview key: NULL, '' and exactly 'null' become 'unknown'.
WITH categories AS (
  SELECT interview_key, year, COLUMNS(lambda c: c IN ('dzongkhag', 'area', 'ai_services_used', 'prod_yesno', 'beehives_yesno', 'meat_yesno', 'calf_y_n_brown_swiss_cross', 'calf_y_n_doeb', 'calf_y_n_mithun', 'calf_y_n_jatsha', 'no_death_zo', 'supervisor_note', 'remarks')) FROM merged_survey
)
SELECT interview_key, year,
       CASE WHEN COLUMNS(* EXCLUDE (interview_key, year)) IS NULL
              OR COLUMNS(* EXCLUDE (interview_key, year)) IN ('', 'null') THEN 'unknown'
            ELSE COLUMNS(* EXCLUDE (interview_key, year)) END
FROM categories
