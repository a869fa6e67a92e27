SELECT * EXCLUDE (load_timestamp)
FROM cleansed_rows
