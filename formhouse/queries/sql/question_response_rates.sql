SELECT event,
       if(is_rating IS NULL, 'Kepuasan terhadap Pemateri', header) AS standard_header,
       count(*) AS asked,
       count(*) FILTER (trim(value, ' ') <> '') AS answered,
       answered / asked AS response_rate
FROM renamed_cells
JOIN sheet_rows USING (sheet_id, row_no)
JOIN title_events USING (title)
LEFT JOIN standard_headers USING (header)
WHERE is_rating IS NOT NULL OR contains(header, 'Pemaparan materi oleh')
GROUP BY event, standard_header
