-- A token is a field with the separator that ends it. A file is sound if tokens cover all of it.
WITH files AS (
    SELECT sheet_id, title,
           regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text,
           regexp_extract_all(text, '(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)[,\r\n]') AS tokens
    FROM sheet_exports
),
placed AS (
    SELECT sheet_id, title, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM files
    WHERE list_aggregate(tokens, 'string_agg', '') = text
),
fields AS (
    SELECT *,
           if(token[1] = '"', replace(token[2:-3], '""', '"'), token[:-2]) AS value,
           count(*) FILTER (token[-1] <> ',') OVER (
               PARTITION BY sheet_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM placed
),
records AS (
    SELECT sheet_id, title,
           list(value ORDER BY place) AS answers,
           row_number() OVER in_order - 1 AS row_no,
           first(answers) OVER in_order AS headers
    FROM fields
    GROUP BY sheet_id, title, line
    HAVING sum(length(token)) > 1
    WINDOW in_order AS (PARTITION BY sheet_id ORDER BY line)
)
SELECT sheet_id, title, row_no,
       [{'header': h, 'value': coalesce(answers[i], '')} FOR h, i IN headers] AS cells
FROM records
WHERE row_no > 0
