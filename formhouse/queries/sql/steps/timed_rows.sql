WITH texts AS (
    SELECT *, trim([c.value FOR c IN cells IF c.header = 'Timestamp'][-1], ' ') AS written
    FROM input_rows
),
readings AS (
    SELECT *,
           regexp_full_match(written, '\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d:[0-5]\d')
               AND NOT contains(written, '0000') AS slashed,
           regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]\d\d:[0-5]\d:[0-5]\d')
               AND NOT contains(written, '0000') AS dashed,
           if(slashed, try_strptime(written, '%m/%d/%Y %H:%M:%S'), NULL) AS month_first,
           if(slashed, try_strptime(written, '%d/%m/%Y %H:%M:%S'), NULL) AS day_first,
           if(dashed, try_strptime(replace(written, 'T', ' '), '%Y-%m-%d %H:%M:%S'), NULL) AS iso
    FROM texts
)
SELECT sheet_id, title, row_no, cells, load_timestamp,
       coalesce(month_first, day_first, iso) AS timestamp,
       coalesce(month_first, day_first, iso)::DATE AS date,
       CASE WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN iso IS NOT NULL THEN 'iso' END AS layout,
       CASE WHEN coalesce(written, '') = '' THEN 'missing'
            WHEN layout IS NULL THEN 'unreadable' END AS reject_reason
FROM readings
