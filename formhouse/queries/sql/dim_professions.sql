SELECT id, profession_name, max(insert_date) AS last_modified_at
FROM dim_professions_history
GROUP BY ALL
