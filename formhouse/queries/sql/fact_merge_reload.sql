-- input_rows = rows_of_the_week
-- cleansed_layer = layer_before_and_after
WITH facts AS (
    SELECT timestamp, event_name, instance_name, degree_program_name, profession_name,
           tahun_angkatan_peserta, keikutsertaan_lanjutan, kritik_dan_saran,
           COLUMNS('^(kepuasan|tingkat|performa)_'),
           bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
    FROM named_responses
    GROUP BY ALL
)
SELECT date_trunc('month', timestamp)::DATE AS month,
       count(*) FILTER (in_old) AS rows_before,
       count(*) FILTER (NOT in_old) AS rows_added,
       count(*) FILTER (NOT in_new) AS rows_removed,
       count(*) FILTER (in_new) AS rows_after
FROM facts
GROUP BY ALL
