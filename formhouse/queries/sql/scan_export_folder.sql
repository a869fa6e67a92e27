SELECT sheet_id, strlen(content) AS size_bytes, id IS NOT NULL AS listed, name, mime_type,
       owners[1].me AS owned_by_me, created_time, modified_time
FROM sheet_exports
LEFT JOIN form_files ON id = sheet_id
WHERE content IS NOT NULL
