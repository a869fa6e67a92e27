SELECT *, NULL::TIMESTAMP AS load_timestamp
FROM read_csv_sheets
WHERE sheet_id IN (SELECT id FROM eligible_files)
