-- rated_catalog
WITH genre_fields AS (
  SELECT line_id, string_split_regex(line, '\t+') AS f FROM genre_lines
),
genre_rows AS (
  SELECT line_id, split_part(f[1], '(', 1) AS title, f[2] AS genre,
         CASE WHEN len(f) < 2 THEN 'missing_field' END AS reason
  FROM genre_fields
),
actor_fields AS (
  SELECT record_id, record,
         string_split_regex(replace(record, chr(10) || chr(9) || chr(9) || chr(9), ';;'), '\t+') AS f
  FROM actor_records
),
actor_rows AS (
  SELECT record_id, f[1] AS person,
         list_transform(string_split(f[2], ';;'), lambda x: split_part(x, '(', 1)) AS titles,
         CASE WHEN record = '' THEN 'empty'
              WHEN len(f) < 2 THEN 'missing_credits'
              WHEN len(list_filter(string_split(f[2], ';;'), lambda x: strpos(x, '(') = 0)) > 0 THEN 'missing_year'
         END AS reason
  FROM actor_fields
),
actress_fields AS (
  SELECT record_id, record,
         string_split_regex(replace(record, chr(10) || chr(9) || chr(9) || chr(9), ';;'), '\t+') AS f
  FROM actress_records
),
actress_rows AS (
  SELECT record_id, f[1] AS person,
         list_transform(string_split(f[2], ';;'), lambda x: split_part(x, '(', 1)) AS titles,
         CASE WHEN record = '' THEN 'empty'
              WHEN len(f) < 2 THEN 'missing_credits'
              WHEN len(list_filter(string_split(f[2], ';;'), lambda x: strpos(x, '(') = 0)) > 0 THEN 'missing_year'
         END AS reason
  FROM actress_fields
),
genre_pairs AS (
  SELECT * FROM (SELECT regexp_replace(replace(title, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, genre FROM genre_rows WHERE reason IS NULL) WHERE title <> ''
),
actor_pairs AS (
  SELECT * FROM (
    SELECT regexp_replace(replace(t, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, person
    FROM (SELECT person, unnest(list_distinct(titles)) AS t FROM actor_rows WHERE reason IS NULL)
  ) WHERE title <> ''
),
actress_pairs AS (
  SELECT * FROM (
    SELECT regexp_replace(replace(t, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, person
    FROM (SELECT person, unnest(list_distinct(titles)) AS t FROM actress_rows WHERE reason IS NULL)
  ) WHERE title <> ''
),
first_actor AS (
  SELECT person FROM actor_rows WHERE reason IS NULL ORDER BY record_id LIMIT 1
),
first_actress AS (
  SELECT person FROM actress_rows WHERE reason IS NULL ORDER BY record_id LIMIT 1
),
catalog_keys AS (
  SELECT title FROM genre_pairs UNION SELECT title FROM actor_pairs UNION SELECT title FROM actress_pairs
),
g_lists AS (SELECT title, list_sort(list(genre)) AS genres FROM genre_pairs GROUP BY title),
a_lists AS (SELECT title, list_sort(list(person)) AS actors FROM actor_pairs GROUP BY title),
s_lists AS (SELECT title, list_sort(list(person)) AS actresses FROM actress_pairs GROUP BY title),
catalog AS (
  SELECT k.title,
         coalesce(g.genres, []::VARCHAR[]) AS genres,
         coalesce(a.actors, []::VARCHAR[]) AS actors,
         coalesce(s.actresses, []::VARCHAR[]) AS actresses
  FROM catalog_keys k
  LEFT JOIN g_lists g USING (title)
  LEFT JOIN a_lists a USING (title)
  LEFT JOIN s_lists s USING (title)
),
plot_flat AS (
  SELECT record_id, record, replace(record, chr(10), ' ') AS s FROM plot_records
),
plot_cut AS (
  SELECT record_id, record, s, strpos(s, 'PL:') AS pl_at,
         replace(substr(s, 1, strpos(s, 'PL:') - 1), 'MV:', '') AS heading
  FROM plot_flat
),
plot_rows AS (
  SELECT record_id,
         regexp_replace(replace(split_part(heading, '(', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         lower(replace(replace(substr(s, pl_at, length(s) - pl_at), 'PL:', ''), 'İ', 'i' || chr(775))) AS plot,
         CASE WHEN record = '' THEN 'empty'
              WHEN pl_at = 0 THEN 'missing_plot'
              WHEN strpos(heading, '(') = 0 THEN 'missing_year'
         END AS reason
  FROM plot_cut
),
rating_fields AS (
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
movie_keys AS (
  SELECT DISTINCT movie_id,
         regexp_replace(replace(split_part(title, '(', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
  FROM movies
),
rated AS (
  SELECT k.title, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
  FROM ratings JOIN movie_keys k USING (movie_id) GROUP BY k.title
),
plot_counts AS (SELECT title, count(*) AS plots FROM plot_rows WHERE reason IS NULL GROUP BY title)
SELECT c.title, c.genres, c.actors, c.actresses, coalesce(p.plots, 0) AS plots, coalesce(r.ratings, 0) AS ratings,
       coalesce(r.raters, 0) AS raters, r.mean_rating
FROM catalog c LEFT JOIN plot_counts p USING (title) LEFT JOIN rated r USING (title)
