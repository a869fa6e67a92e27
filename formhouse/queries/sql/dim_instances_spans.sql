WITH days AS (
    SELECT *,
           insert_date - lag(insert_date) OVER (PARTITION BY instance_name ORDER BY insert_date)
               AS absence
    FROM dim_instances_history
),
numbered AS (
    SELECT *,
           1 + count(*) FILTER (absence > 90) OVER (PARTITION BY instance_name ORDER BY insert_date)
               AS span
    FROM days
)
SELECT id, instance_name, span,
       min(insert_date) AS valid_from, max(insert_date) AS valid_to, count(*) AS days_seen
FROM numbered
GROUP BY ALL
