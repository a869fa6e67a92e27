-- input_rows = rows_of_the_week
SELECT event_slug, date, count(*) AS responses, max(load_timestamp) AS load_timestamp, action
FROM reloaded_layer
GROUP BY ALL
