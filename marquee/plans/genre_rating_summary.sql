-- genre_rating_summary
WITH rating_fields AS (
  SELECT line_id, line, landed_at, string_split(line, ',') AS f FROM (SELECT DISTINCT * FROM rating_rows)
),
rating_parsed AS (
  SELECT line_id, line, landed_at, f,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN TRY_CAST(trim(f[3], chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || ' ') AS DOUBLE) END AS rating,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN to_timestamp(TRY_CAST(f[4] AS BIGINT)) END AS rated_at
  FROM rating_fields
),
rating_checked AS (
  SELECT *,
         CASE WHEN starts_with(line, 'u') THEN 'header'
              WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
              WHEN rating IS NULL THEN 'bad_rating'
         END AS reason
  FROM rating_parsed
),
ratings AS (
  SELECT line_id, user_id, movie_id, rating, rated_at, landed_at FROM rating_checked WHERE reason IS NULL
),
movie_fields AS (
  SELECT line_id, line,
         regexp_extract(line, '^([^,]*)', 1) AS id_text,
         strpos(line, ',') > 0 AS has_title,
         regexp_matches(line, '^[^,]*,"') AS quoted
  FROM movie_rows
),
movie_parts AS (
  SELECT line_id, id_text, has_title,
         CASE WHEN quoted THEN replace(regexp_extract(line, '^[^,]*,"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(line, '^[^,]*,([^,]*)', 1) END AS title,
         CASE WHEN quoted THEN regexp_extract(line, '^[^,]*,"(?:[^"]|"")*",([^,]*)', 1)
              ELSE regexp_extract(line, '^[^,]*,[^,]*,([^,]*)', 1) END AS genres_text,
         CASE WHEN quoted THEN regexp_matches(line, '^[^,]*,"(?:[^"]|"")*",')
              ELSE regexp_matches(line, '^[^,]*,[^,]*,') END AS has_genres
  FROM movie_fields
),
movies AS (
  SELECT line_id, CAST(id_text AS INTEGER) AS movie_id, title,
         CASE WHEN has_genres THEN string_split(genres_text, '|') ELSE []::VARCHAR[] END AS genres
  FROM movie_parts
  WHERE regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS INTEGER) IS NOT NULL AND has_title
),
movie_genres AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies)
SELECT genre, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings JOIN movie_genres USING (movie_id) GROUP BY genre
