-- link_rated_titles_to_plots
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
)
SELECT DISTINCT m.movie_id, p.record_id FROM (SELECT movie_id, regexp_replace(replace(split_part(title, '(', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title FROM movies) m JOIN plot_rows p ON p.reason IS NULL AND p.title = m.title WHERE m.title <> ''
