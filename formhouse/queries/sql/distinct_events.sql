SELECT title, event, event_slug,
       count(DISTINCT sheet_id) AS sheets,
       count(*) AS responses,
       count(*) OVER (PARTITION BY event_slug) > 1 AS slug_shared
FROM sheet_rows
JOIN title_events USING (title)
GROUP BY title, event, event_slug
