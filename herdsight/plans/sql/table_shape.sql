-- Rows of the merged table, repeats included, and its number of columns (year included).
SELECT (SELECT count(*) FROM merged_survey)::BIGINT AS n_rows,
       (SELECT len(json_keys(to_json(m))) FROM (SELECT * FROM merged_survey LIMIT 1) m)::INTEGER AS n_columns
