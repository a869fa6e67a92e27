-- input_rows = rows_by_window
WITH counted AS (
    SELECT window_start,
           (SELECT count(*) FROM discover_changed_sheets listed
            WHERE listed.window_start = week.window_start) AS sheets,
           (SELECT count(*) FROM timed_rows WHERE load_timestamp = window_end) AS rows_read,
           (SELECT count(reject_reason) FROM timed_rows
            WHERE load_timestamp = window_end) AS rows_rejected,
           (SELECT count(*) FROM backfill_ingest WHERE load_timestamp = window_end) AS rows_current
    FROM load_windows week
)
SELECT window_start,
       if(sheets = 0, 'skipped', 'loaded') AS status,
       if(window_start <= TIMESTAMP '2023-12-25 03:00:00', 1, 2)::BIGINT AS sitting,
       sheets, rows_read, rows_rejected, rows_current
FROM counted
