WITH moments AS (
    SELECT event, timestamp, count(*) AS arrivals,
           timestamp > lag(timestamp) OVER (PARTITION BY event ORDER BY timestamp)
               + INTERVAL 30 MINUTE AS opens
    FROM stored_responses
    GROUP BY event, timestamp
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY event ORDER BY timestamp) AS burst
    FROM moments
)
SELECT event, min(timestamp) AS first_response, max(timestamp) AS last_response,
       sum(arrivals)::BIGINT AS responses
FROM numbered
GROUP BY event, burst
