-- input_rows = rows_of_the_week
SELECT * FROM cleansed_rows
