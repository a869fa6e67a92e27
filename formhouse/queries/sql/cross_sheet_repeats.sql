SELECT event, holder AS sheet_id, kept_in, count(*) AS rows
FROM (SELECT event, unnest(holders) AS holder, sheet_id AS kept_in FROM surviving_rows)
WHERE holder <> kept_in
GROUP BY ALL
