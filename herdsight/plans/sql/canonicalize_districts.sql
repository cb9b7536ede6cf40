-- Exact respelling of the four old district spellings.
SELECT interview_key, year,
       CASE dzongkhag
         WHEN 'Monggar' THEN 'Mongar'
         WHEN 'Pema Gatshel' THEN 'Pemagatshel'
         WHEN 'Trashi Yangtse' THEN 'Trashiyangtse'
         WHEN 'Lhuentse' THEN 'Lhuntse'
         ELSE dzongkhag END AS dzongkhag
FROM merged_survey
