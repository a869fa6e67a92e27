-- input_rows = rows_by_window
SELECT *
FROM cleansed_rows
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY event_slug)
