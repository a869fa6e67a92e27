WITH members(dimension, id) AS (
    SELECT 'dim_events', id FROM dim_events
    UNION ALL SELECT 'dim_instances', id FROM dim_instances
    UNION ALL SELECT 'dim_degree_programs', id FROM dim_degree_programs
    UNION ALL SELECT 'dim_professions', id FROM dim_professions
),
dimensions(name, place) AS (
    VALUES ('dim_events', 1), ('dim_instances', 2), ('dim_degree_programs', 3),
           ('dim_professions', 4)
),
uses AS (
    SELECT unnest([event_id, instance_id, degree_program_id, profession_id]) AS key,
           unnest([1, 2, 3, 4]) AS key_place
    FROM fact_rates_by_responses
)
SELECT name AS dimension,
       (SELECT count(DISTINCT id) FROM members WHERE dimension = name) AS ids,
       (SELECT count(*) FROM (
           SELECT id FROM members WHERE dimension = name GROUP BY id HAVING count(id) > 1
       )) AS repeated_ids,
       (SELECT count(id) FROM (
           SELECT id FROM members WHERE dimension = name
           EXCEPT SELECT key FROM uses WHERE key_place = place
       )) AS unused_ids,
       (SELECT count(key) FROM uses
        WHERE key_place = place
          AND NOT EXISTS (FROM members WHERE dimension = name AND id = key)) AS orphan_facts,
       (SELECT count(*) FROM uses WHERE key_place = place AND key IS NULL) AS null_key_facts
FROM dimensions
