SELECT DISTINCT title,
       title.replace('Feedback ', '').replace('(Jawaban)', '').replace('(Responses)', '')
            .regexp_replace('^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS base
FROM input_rows
