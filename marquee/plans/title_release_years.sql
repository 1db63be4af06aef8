-- title_release_years
WITH dated AS (SELECT regexp_replace(replace(split_part(line, '(', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title_key, regexp_extract(line, '\A[^(]*\(([0-9]{4})(/[IVXLCDM]+)?\)', 1) AS y, line FROM movie_lines)
SELECT title_key, list_sort(list(DISTINCT CAST(y AS INTEGER))) AS years, min(CAST(y AS INTEGER)) AS first_year, max(CAST(y AS INTEGER)) AS last_year, count(DISTINCT line) AS lines FROM dated WHERE title_key <> '' AND y <> '' GROUP BY title_key
