WITH objects(object_name, entries) AS (
    SELECT 'dim_events_history', list((insert_date, id)) FROM dim_events_history
    UNION ALL SELECT 'dim_events', list((held_at, id)) FROM dim_events
    UNION ALL SELECT 'dim_instances_history', list((insert_date, id)) FROM dim_instances_history
    UNION ALL SELECT 'dim_instances', list((last_modified_at, id)) FROM dim_instances
    UNION ALL
    SELECT 'dim_degree_programs_history', list((insert_date, id)) FROM dim_degree_programs_history
    UNION ALL SELECT 'dim_degree_programs', list((last_modified_at, id)) FROM dim_degree_programs
    UNION ALL SELECT 'dim_professions_history', list((insert_date, id)) FROM dim_professions_history
    UNION ALL SELECT 'dim_professions', list((last_modified_at, id)) FROM dim_professions
    UNION ALL
    SELECT 'fact_rates_by_responses', list((timestamp::DATE, event_id))
    FROM fact_rates_by_responses
    UNION ALL
    SELECT 'view_fact_rates_by_responses', list((timestamp::DATE, event_name))
    FROM view_fact_rates_by_responses
)
SELECT object_name,
       date_trunc('month', entry[1])::DATE AS month,
       count(entry) AS row_count,
       count(DISTINCT entry[2]) AS members
FROM (SELECT object_name, unnest(coalesce(entries, [NULL])) AS entry FROM objects)
GROUP BY ALL
