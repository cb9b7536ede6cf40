-- Interviews per fieldwork assignment and round, the round's total, the assignment's share of
-- its round, and whether that share exceeds one in twenty.
WITH per AS (
  SELECT year, assignment_id, count(*)::BIGINT AS n_interviews,
         count(DISTINCT interview_key)::BIGINT AS n_keys
  FROM merged_survey GROUP BY year, assignment_id
), totals AS (
  SELECT year, sum(n_interviews)::BIGINT AS n_round FROM per GROUP BY year
)
SELECT per.year, assignment_id, n_interviews, n_keys, n_round,
       n_interviews / n_round AS share, n_interviews / n_round > 0.05 AS outsized
FROM per JOIN totals USING (year)
