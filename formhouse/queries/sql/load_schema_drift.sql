WITH loads AS (
    SELECT *, lag(load_timestamp) OVER (PARTITION BY event ORDER BY load_timestamp) AS previous_load
    FROM (SELECT DISTINCT event, load_timestamp FROM infer_load_schemas)
),
new_columns AS (
    SELECT event, load_timestamp, column_name, previous_load, data_type AS new_type
    FROM loads
    JOIN infer_load_schemas USING (event, load_timestamp)
    WHERE previous_load IS NOT NULL
),
old_columns AS (
    SELECT loads.event, loads.load_timestamp, column_name, previous_load, data_type AS old_type
    FROM loads
    JOIN infer_load_schemas earlier
      ON earlier.event = loads.event AND earlier.load_timestamp = previous_load
)
SELECT event, load_timestamp, column_name, previous_load,
       CASE WHEN old_type IS NULL THEN 'added'
            WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change,
       old_type, new_type
FROM old_columns
FULL JOIN new_columns USING (event, load_timestamp, column_name, previous_load)
WHERE old_type IS DISTINCT FROM new_type
