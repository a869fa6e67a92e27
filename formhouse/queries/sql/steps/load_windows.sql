SELECT window_start, window_start + INTERVAL 7 DAY AS window_end
FROM generate_series(
    TIMESTAMP '2022-06-06 03:00:00', TIMESTAMP '2025-02-24 03:00:00', INTERVAL 7 DAY
) AS mondays(window_start)
