SELECT *, if(overall_event_rates BETWEEN 1 AND 5, overall_event_rates, NULL) AS rating
FROM view_fact_rates_by_responses
