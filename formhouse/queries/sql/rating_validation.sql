SELECT sheet_id,
       if(is_rating, header, 'Kepuasan terhadap Pemateri') AS standard_header,
       count(*) FILTER (coalesce(trim(value, ' '), '') = '') AS blank,
       count(*) FILTER (trim(value, ' ') <> '' AND number IS NULL) AS not_numeric,
       count(*) FILTER (number < 1 OR number > 5) AS out_of_range,
       count(*) FILTER (number BETWEEN 1 AND 5 AND number <> floor(number)) AS fractional,
       count(*) FILTER (number IN (1, 2, 3, 4, 5)) AS valid
FROM renamed_cells
LEFT JOIN standard_headers USING (header)
WHERE is_rating OR contains(header, 'Pemaparan materi oleh')
GROUP BY ALL
