SELECT sheet_id, title, row_no, cells, window_end AS load_timestamp
FROM sheet_rows
JOIN discover_changed_sheets USING (sheet_id)
