-- search_term_popularity
WITH phrases AS (
  SELECT search_id, user_id, trim(regexp_replace(lower(replace(terms, 'İ', 'i' || chr(775))), '\s+', ' ', 'g')) AS phrase
  FROM (SELECT DISTINCT * FROM plot_searches)
),
counts AS (
  SELECT phrase, count(DISTINCT search_id) AS searches, count(DISTINCT user_id) AS users
  FROM phrases WHERE phrase <> '' GROUP BY phrase
)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, phrase) AS INTEGER) AS rank, phrase, searches, users FROM counts ORDER BY searches DESC, phrase LIMIT 50
