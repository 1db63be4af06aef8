-- clean_actor_list
WITH actor_fields AS (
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
)
SELECT record_id, person, titles FROM actor_rows WHERE reason IS NULL
