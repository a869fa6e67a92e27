SELECT event, date,
       date - min(date) OVER (PARTITION BY event) AS days_after,
       count(*) AS responses,
       (sum(count(*)) OVER (PARTITION BY event ORDER BY date))::BIGINT AS cumulative,
       cumulative / sum(count(*)) OVER (PARTITION BY event) AS cumulative_share
FROM stored_responses
GROUP BY event, date
