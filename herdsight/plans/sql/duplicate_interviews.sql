-- Interviews (year, key) found in more than one row, with their distinct versions.
WITH versions AS (
  SELECT *, count(*) AS _c FROM merged_survey GROUP BY ALL
)
SELECT year, interview_key, sum(_c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM versions GROUP BY year, interview_key HAVING sum(_c) > 1
