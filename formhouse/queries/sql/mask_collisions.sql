SELECT sheet_id, row_no, event, date, copies, identities
FROM surviving_rows
WHERE identities > 1
