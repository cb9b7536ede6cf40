-- Interviews that started outside the calendar year of their extract.
SELECT interview_key, year, interview_start
FROM merged_survey
WHERE interview_start < make_timestamp(year, 1, 1, 0, 0, 0)
   OR interview_start >= make_timestamp(year + 1, 1, 1, 0, 0, 0)
