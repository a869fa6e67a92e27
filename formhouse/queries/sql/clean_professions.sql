SELECT pekerjaan AS typed,
       CASE WHEN pekerjaan IN ('Guru', 'Dosen') THEN 'Dosen/Guru'
            WHEN pekerjaan = 'Lainnya' THEN 'Umum'
            ELSE pekerjaan END AS cleaned,
       count(*) AS responses
FROM harmonized_rows
GROUP BY ALL
