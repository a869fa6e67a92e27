SELECT sheet_id, header,
       regexp_replace(header, '[^A-Za-z0-9\t-\r\x{85}\pZ]', '', 'g').lower().replace(' ', '_')
           AS column_name,
       count(*) AS cell_count,
       CASE WHEN column_name = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY sheet_id, column_name) > 1 THEN 'collision'
            WHEN regexp_matches(column_name, '[^a-z0-9_]') THEN 'white_space' END AS problem
FROM sheet_cells
WHERE header <> ''
GROUP BY sheet_id, header
