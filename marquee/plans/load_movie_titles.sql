-- load_movie_titles
WITH movie_fields AS (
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
)
SELECT line_id, movie_id, title FROM movies
