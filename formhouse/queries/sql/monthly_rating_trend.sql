WITH facts AS (
    SELECT date_trunc('month', timestamp)::DATE AS fact_month,
           if(overall_event_rates BETWEEN 1 AND 5, overall_event_rates, NULL) AS rating
    FROM fact_rates_by_responses
),
months AS (
    SELECT unnest(generate_series(min(fact_month), max(fact_month), INTERVAL 1 MONTH))::DATE
               AS month
    FROM facts
)
SELECT month,
       count(*) FILTER (fact_month = month) AS responses,
       count(rating) FILTER (fact_month = month) AS rated,
       avg(rating) FILTER (fact_month = month) AS mean_overall,
       avg(rating) FILTER (fact_month = month - INTERVAL 1 MONTH) AS previous_mean,
       avg(rating) AS moving_mean
FROM months
LEFT JOIN facts ON fact_month BETWEEN month - INTERVAL 2 MONTH AND month
GROUP BY month
