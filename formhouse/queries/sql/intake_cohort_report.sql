SELECT tahun_acara,
       if(tahun_angkatan_peserta BETWEEN 2000 AND tahun_acara, tahun_angkatan_peserta, NULL)
           AS intake_year,
       program_studi,
       count(*) AS responses,
       count(DISTINCT event) AS events,
       avg(rating) AS mean_overall,
       count(*) / sum(count(*)) OVER (PARTITION BY tahun_acara) AS year_share
FROM rated_responses
GROUP BY tahun_acara, intake_year, program_studi
