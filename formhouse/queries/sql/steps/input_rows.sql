SELECT sheet_id, title, row_no, cells, NULL::TIMESTAMP AS load_timestamp
FROM sheet_rows
