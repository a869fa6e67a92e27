SELECT sheet_id, cell.header, cell.value
FROM (SELECT sheet_id, unnest(cells) AS cell FROM sheet_rows)
WHERE cell IS NOT NULL
