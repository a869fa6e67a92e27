-- input_rows = titles_of_eligible_files
WITH listed AS (
    SELECT event_slug, count(*) AS files, max(greatest(created_time, modified_time)) AS last_change
    FROM eligible_files
    JOIN title_events ON title = name
    GROUP BY event_slug
),
loaded AS (
    SELECT event_slug, count(*) AS responses, max(load_timestamp) AS last_load
    FROM stored_with_slug
    GROUP BY event_slug
)
SELECT event_slug, coalesce(files, 0) AS sheets, last_change,
       coalesce(responses, 0) AS stored_rows, last_load,
       CASE WHEN responses IS NULL THEN 'missing'
            WHEN files IS NULL THEN 'orphan'
            WHEN last_change > last_load THEN 'stale'
            ELSE 'current' END AS status
FROM listed
FULL JOIN loaded USING (event_slug)
