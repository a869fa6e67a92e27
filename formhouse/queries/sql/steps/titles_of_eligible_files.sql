SELECT name AS title
FROM eligible_files
