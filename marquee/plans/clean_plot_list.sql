-- clean_plot_list
WITH plot_flat AS (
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
SELECT record_id, title, plot FROM plot_rows WHERE reason IS NULL
