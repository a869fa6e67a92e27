-- input_rows = rows_of_json_loads
-- title_bases = bare_titles
SELECT * FROM cleansed_rows
