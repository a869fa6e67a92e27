WITH last_members AS (
    SELECT *
    FROM json_members
    QUALIFY place = max(place) OVER (PARTITION BY line_id, key)
)
SELECT line_id,
       event.lower().replace(' -', '').replace('''', '').replace('/', '_')
            .replace('(', '').replace(')', '').replace(' ', '_') AS event_slug,
       load_timestamp,
       max(day) FILTER (key = 'Date') AS date,
       max(moment) FILTER (key = 'Timestamp') AS timestamp,
       count(*) FILTER (kind <> 'NULL') AS filled_fields
FROM last_members
GROUP BY line_id, event, load_timestamp
HAVING date IS NOT NULL
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY event_slug)
