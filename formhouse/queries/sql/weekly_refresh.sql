-- input_rows = rows_of_the_week
-- cleansed_layer = reloaded_layer
SELECT * FROM view_fact_rates_by_responses
