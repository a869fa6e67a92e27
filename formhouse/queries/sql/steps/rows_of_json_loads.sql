SELECT event_slug AS sheet_id, event AS title, line_id AS row_no,
       list({'header': key, 'value': text} ORDER BY place) AS cells,
       load_timestamp
FROM json_members
JOIN load_json_tables USING (line_id, load_timestamp)
GROUP BY event_slug, event, line_id, load_timestamp
