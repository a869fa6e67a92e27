SELECT sheet_id, row_no, timestamp, date, layout, reject_reason
FROM timed_rows
