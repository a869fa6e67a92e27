WITH objects(object_name, days) AS (
    SELECT 'dim_events_history', list(insert_date) FROM dim_events_history
    UNION ALL SELECT 'dim_events', list(held_at) FROM dim_events
    UNION ALL SELECT 'dim_instances_history', list(insert_date) FROM dim_instances_history
    UNION ALL SELECT 'dim_instances', list(last_modified_at) FROM dim_instances
    UNION ALL
    SELECT 'dim_degree_programs_history', list(insert_date) FROM dim_degree_programs_history
    UNION ALL SELECT 'dim_degree_programs', list(last_modified_at) FROM dim_degree_programs
    UNION ALL SELECT 'dim_professions_history', list(insert_date) FROM dim_professions_history
    UNION ALL SELECT 'dim_professions', list(last_modified_at) FROM dim_professions
    UNION ALL SELECT 'fact_rates_by_responses', list(timestamp::DATE) FROM fact_rates_by_responses
    UNION ALL
    SELECT 'view_fact_rates_by_responses', list(timestamp::DATE) FROM view_fact_rates_by_responses
)
SELECT object_name,
       coalesce(len(days), 0) AS row_count,
       list_min(days) AS first_date,
       list_max(days) AS last_date,
       coalesce(list_unique([date_trunc('month', day) FOR day IN days]), 0)::BIGINT AS months
FROM objects
