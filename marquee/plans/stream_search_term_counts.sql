-- stream_search_term_counts
WITH phrases AS (
  SELECT search_id, date_trunc('day', searched_at) AS day, trim(regexp_replace(lower(replace(terms, 'İ', 'i' || chr(775))), '\s+', ' ', 'g')) AS phrase
  FROM (SELECT DISTINCT * FROM plot_searches)
)
SELECT day, phrase, count(DISTINCT search_id) AS searches FROM phrases WHERE phrase <> '' GROUP BY day, phrase
