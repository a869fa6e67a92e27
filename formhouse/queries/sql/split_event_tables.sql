WITH stored_columns AS (
    SELECT list(column_name) AS names FROM (DESCRIBE stored_responses)
),
filled AS (
    SELECT event, list(DISTINCT name) AS present
    FROM (
        UNPIVOT (SELECT event AS owner, COLUMNS(*)::VARCHAR FROM stored_responses)
        ON * EXCLUDE (owner)
    ) AS answers(event, name)
    GROUP BY event
),
sized AS (
    SELECT event, count(*) AS responses, count(DISTINCT date) AS days,
           (SELECT names FROM stored_columns) AS names
    FROM stored_responses
    GROUP BY event
)
SELECT event, responses, days,
       [name FOR name IN names IF name IN present] AS kept_columns,
       [name FOR name IN names IF name NOT IN present] AS dropped_columns
FROM sized
JOIN filled USING (event)
