SELECT id, instance_name, max(insert_date) AS last_modified_at
FROM dim_instances_history
GROUP BY ALL
