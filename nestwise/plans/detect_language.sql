SELECT DISTINCT search_id, coalesce(lang, detected) AS lang, detected FROM (
  SELECT search_id, lang,
    CASE WHEN regexp_matches(coalesce(search_query, ''), '[\x{0C80}-\x{0CFF}]') THEN 'kn'
         WHEN regexp_matches(coalesce(search_query, ''), '[\x{0B80}-\x{0BFF}]') THEN 'ta'
         WHEN regexp_matches(coalesce(search_query, ''), '[\x{0900}-\x{097F}]') THEN 'hi'
         ELSE 'en' END AS detected
  FROM searches
)
