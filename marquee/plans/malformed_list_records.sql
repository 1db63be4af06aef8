-- malformed_list_records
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
SELECT 'genre_lines' AS source, line_id AS id, reason FROM genre_rows WHERE reason IS NOT NULL
UNION ALL SELECT 'actor_records', record_id, reason FROM actor_rows WHERE reason IS NOT NULL
UNION ALL SELECT 'actress_records', record_id, reason FROM actress_rows WHERE reason IS NOT NULL
UNION ALL SELECT 'plot_records', record_id, reason FROM plot_rows WHERE reason IS NOT NULL
