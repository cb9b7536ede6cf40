-- Mean cleaned milk production per exact answer to the AI-services question.
WITH m AS (
  SELECT avg(qty_prod_milk) FILTER (WHERE NOT isnan(qty_prod_milk)) AS prod FROM merged_survey
), clean AS (
  SELECT CASE WHEN ai_services_used IS NULL OR ai_services_used IN ('', 'null') THEN 'unknown'
              WHEN regexp_full_match(ai_services_used, '[0-9.]+') THEN 'unknown'
              ELSE ai_services_used END AS answer,
         round(coalesce(CASE WHEN isnan(qty_prod_milk) THEN NULL ELSE qty_prod_milk END, m.prod), 2) AS qty_prod_milk
  FROM merged_survey, m
)
SELECT answer, avg(qty_prod_milk) AS mean_qty_prod_milk FROM clean GROUP BY answer
