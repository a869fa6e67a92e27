WITH days AS (
    SELECT line_id, if(arg_max(kind, place) = 'VARCHAR', arg_max(text, place), NULL) AS day
    FROM json_members
    WHERE key = 'Date'
    GROUP BY line_id
),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY event, load_timestamp, record) || record AS copy
    FROM json_lines
    LEFT JOIN days USING (line_id)
),
loads AS (
    SELECT event, load_timestamp,
           list(copy) AS held,
           list_distinct(list(day)) AS dated,
           lag(load_timestamp) OVER in_order AS previous_load,
           lag(held, 1, []) OVER in_order AS held_before,
           lag(dated, 1, []) OVER in_order AS dated_before
    FROM copies
    GROUP BY event, load_timestamp
    WINDOW in_order AS (PARTITION BY event ORDER BY load_timestamp)
)
SELECT event, load_timestamp, previous_load,
       len(held) AS records,
       len(held) - len(list_intersect(held, held_before)) AS added,
       len(held_before) - len(list_intersect(held, held_before)) AS removed,
       len(dated_before) - len(list_intersect(dated, dated_before)) AS days_dropped
FROM loads
