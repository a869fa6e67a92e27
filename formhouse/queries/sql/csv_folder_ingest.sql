-- input_rows = rows_of_eligible_exports
SELECT * FROM cleanse_responses
