-- actor_genre_profile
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
records AS (
  SELECT title AS name, array_to_string(genres, ';;') AS genres, array_to_string(actors, ';;') AS actors,
         array_to_string(actresses, ';;') AS actresses
  FROM catalog
),
substring_actor AS (
  SELECT regexp_replace(person, ' \([IVXLCDM]+\)$', '') AS actor FROM first_actor
)
SELECT actor, genre, count(DISTINCT title) AS titles FROM (SELECT title, unnest(actors) AS actor FROM catalog) JOIN (SELECT title, unnest(genres) AS genre FROM catalog) USING (title) GROUP BY actor, genre
