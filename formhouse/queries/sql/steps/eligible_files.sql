SELECT *
FROM form_files
WHERE mime_type = 'application/vnd.google-apps.spreadsheet'
  AND name NOT ILIKE '%output%'
  AND owners[1].me = false
