SELECT *
FROM rows_by_window
WHERE load_timestamp = TIMESTAMP '2025-02-24 03:00:00'
