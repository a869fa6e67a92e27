WITH tested AS (
    SELECT event,
           regexp_matches(kritik_dan_saran, '[[:alnum:]]@[[:alnum:]-]+\.[[:alpha:]]') AS has_email,
           regexp_matches(kritik_dan_saran, '(\d[ -]?){8}\d') AS has_phone,
           regexp_matches(nama_lengkap, '[[:alpha:]]')
               AND nama_lengkap NOT LIKE '%*%' AND nama_lengkap <> 'NA' AS has_name,
           regexp_matches(npm, '\d') AND npm NOT LIKE '%*%' AS has_number
    FROM stored_responses
)
SELECT event, count(*) AS responses,
       count(*) FILTER (has_email) AS email_comments,
       count(*) FILTER (has_phone) AS phone_comments,
       count(*) FILTER (has_name) AS readable_names,
       count(*) FILTER (has_number) AS readable_numbers,
       count(*) FILTER (has_email OR has_phone OR has_name OR has_number) AS exposed_rows
FROM tested
GROUP BY event
