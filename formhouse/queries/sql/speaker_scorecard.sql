WITH talks AS (
    SELECT sheet_id,
           trim(header[length('Pemaparan materi oleh ') + 1:], ' ') AS speaker,
           try_cast(trim(value, ' ')[1] AS INT) AS rating
    FROM sheet_cells
    WHERE starts_with(header, 'Pemaparan materi oleh ')
      AND regexp_full_match(trim(value, ' '), '[1-5](\.0+)?')
)
SELECT speaker, count(DISTINCT sheet_id) AS sheets, count(*) AS ratings,
       avg(rating) AS mean_rating, avg((rating >= 4)::INT) AS satisfied_share
FROM talks
WHERE speaker <> ''
GROUP BY speaker
