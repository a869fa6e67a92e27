-- input_rows = rows_of_the_week
SELECT sheet_id, row_no, event_slug, timestamp, date, load_timestamp,
       [
           {
               'name': regexp_replace(c.header, '[^A-Za-z0-9\t-\r\x{85}\pZ]', '', 'g')
                           .lower().replace(' ', '_'),
               'value': c.value
           }
           FOR c IN cells IF c.header NOT IN ('', 'Timestamp')
       ] AS fields
FROM timed_rows
JOIN title_events USING (title)
WHERE reject_reason IS NULL
