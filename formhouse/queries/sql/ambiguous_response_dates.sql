SELECT sheet_id,
       count(*) FILTER (layout = 'month_first' AND day(date) <= 12 AND day(date) <> month(date))
           AS ambiguous,
       count(*) FILTER (layout = 'month_first' AND day(date) > 12) AS month_first,
       count(*) FILTER (layout = 'day_first') AS day_first,
       CASE WHEN day_first > month_first THEN 'misread'
            WHEN day_first > 0 THEN 'mixed'
            WHEN month_first = 0 THEN 'unconfirmed'
            ELSE 'safe' END AS verdict
FROM parse_response_times
GROUP BY sheet_id
HAVING ambiguous > 0
