-- Deaths per year and animal in the cleaned table. Death counts are whole numbers, so a gap
-- takes the whole-table mean truncated toward zero; labels drop every 'no_death_' and then
-- turn '_' into a space.
WITH counts AS (
  SELECT year, COLUMNS(lambda c: starts_with(c, 'no_death_') AND c <> 'no_death_zo') FROM merged_survey
), long AS (
  SELECT * FROM counts UNPIVOT INCLUDE NULLS (v FOR death_column IN (COLUMNS(* EXCLUDE (year))))
), fill AS (
  SELECT death_column, trunc(avg(v))::BIGINT AS mean_fill FROM long GROUP BY death_column
)
SELECT year, replace(replace(death_column, 'no_death_', ''), '_', ' ') AS animal,
       coalesce(sum(coalesce(v, mean_fill)), 0)::BIGINT AS deaths
FROM long JOIN fill USING (death_column)
GROUP BY year, animal
