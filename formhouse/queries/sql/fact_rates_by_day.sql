SELECT event_id, timestamp::DATE AS day,
       avg(if(COLUMNS('^avg_') BETWEEN 1 AND 5, COLUMNS('^avg_'), NULL))
FROM fact_rates_by_responses
GROUP BY event_id, day
