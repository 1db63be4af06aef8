-- clean_genre_list
WITH genre_fields AS (
  SELECT line_id, string_split_regex(line, '\t+') AS f FROM genre_lines
),
genre_rows AS (
  SELECT line_id, split_part(f[1], '(', 1) AS title, f[2] AS genre,
         CASE WHEN len(f) < 2 THEN 'missing_field' END AS reason
  FROM genre_fields
)
SELECT line_id, title, genre FROM genre_rows WHERE reason IS NULL
