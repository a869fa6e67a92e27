SELECT event_slug, date, load_timestamp, count(*) AS records
FROM load_json_tables
GROUP BY ALL
