-- series_episode_counts
WITH episodes AS (SELECT regexp_replace(replace(split_part(line, '(', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS series, line FROM movie_lines WHERE starts_with(line, '"') AND contains(line, '{'))
SELECT series, count(DISTINCT line) AS episodes FROM episodes WHERE series <> '' GROUP BY series
