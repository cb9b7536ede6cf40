-- Merged rows ranked by raw district (code point order, NULL last), year and interview key.
SELECT row_number() OVER (ORDER BY dzongkhag ASC NULLS LAST, year ASC, interview_key ASC)::BIGINT AS rank,
       dzongkhag, year, interview_key
FROM merged_survey
