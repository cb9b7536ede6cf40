-- Area kept when exactly Rural, Urban or unknown; anything else becomes unknown.
SELECT interview_key, year,
       CASE WHEN area IN ('Rural', 'Urban', 'unknown') THEN area ELSE 'unknown' END AS area
FROM merged_survey
