SELECT * EXCLUDE (title, load_timestamp, timestamp, date, layout, reject_reason)
         RENAME (time_text AS timestamp)
FROM harmonized_rows
