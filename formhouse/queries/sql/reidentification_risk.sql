WITH compared AS (
    SELECT event,
           count(*) OVER (
               PARTITION BY event, instansi, program_studi, pekerjaan, tahun_angkatan_peserta
           ) AS alike
    FROM stored_responses
)
SELECT event, count(*) AS responses,
       count(*) FILTER (alike = 1) AS unique_rows,
       count(*) FILTER (alike < 5) AS exposed_rows,
       exposed_rows / responses AS exposed_share
FROM compared
GROUP BY event
