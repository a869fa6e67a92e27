SELECT * FROM fact_rates_by_responses
