SELECT *, 'kept' AS action
FROM stored_with_slug
WHERE event_slug NOT IN (SELECT event_slug FROM weekly_ingest)
UNION ALL BY NAME
SELECT *,
       if(event_slug IN (SELECT event_slug FROM stored_with_slug), 'replaced', 'inserted') AS action
FROM weekly_ingest
