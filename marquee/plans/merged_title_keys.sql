-- merged_title_keys
WITH keyed AS (SELECT regexp_replace(replace(split_part(line, '(', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title_key, line FROM movie_lines)
SELECT title_key, count(DISTINCT line) AS lines FROM keyed WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT line) >= 2
