-- Merged rows whose district is NULL, '' or exactly 'null'.
SELECT interview_key, year, dzongkhag
FROM merged_survey
WHERE dzongkhag IS NULL OR dzongkhag IN ('', 'null')
