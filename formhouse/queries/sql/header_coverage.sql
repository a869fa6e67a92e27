WITH counted AS (
    SELECT coalesce(header, '') AS header, count(DISTINCT sheet_id) AS sheets,
           count(*) AS cell_count, count(*) FILTER (value <> '') AS filled_cells
    FROM sheet_cells
    GROUP BY ALL
)
SELECT header,
       CASE WHEN header = '' THEN 'blank'
            WHEN regexp_matches(header, 'Follow|follow|Merge|merge|Presensi|presensi|no')
                THEN 'dropped'
            WHEN known.alias IS NOT NULL THEN 'alias'
            WHEN is_rating IS NOT NULL THEN 'standard'
            WHEN contains(header, 'Pemaparan materi oleh') THEN 'speaker'
            ELSE 'extra' END AS treatment,
       CASE treatment WHEN 'alias' THEN known.standard_header
                      WHEN 'standard' THEN header
                      WHEN 'speaker' THEN 'Kepuasan terhadap Pemateri' END AS standard_header,
       sheets, cell_count, filled_cells
FROM counted
LEFT JOIN standard_headers USING (header)
LEFT JOIN header_aliases known ON known.alias = header
