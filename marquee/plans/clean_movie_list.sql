-- clean_movie_list
WITH dummy AS (SELECT 1)
SELECT DISTINCT split_part(line, '(', 1) AS title FROM movie_lines
