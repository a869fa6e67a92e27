SELECT sheet_id, row_no, event, timestamp, copies
FROM surviving_rows
