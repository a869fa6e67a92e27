WITH visits AS (
    SELECT respondent, date, lower(trim(keikutsertaan_lanjutan, ' ')) AS said
    FROM respondent_days
    JOIN title_events USING (title)
    QUALIFY row_number() OVER (
        PARTITION BY respondent, event ORDER BY timestamp, sheet_id, row_no
    ) = 1
),
followed AS (
    SELECT year(date) AS year,
           if(said IN ('ya', 'mungkin', 'tidak'), said, NULL) AS answer,
           date < max(date) OVER (PARTITION BY respondent) AS came_back
    FROM visits
)
SELECT year, answer, count(*) AS visits, count(*) FILTER (came_back) AS returned,
       returned / count(*) AS return_share
FROM followed
GROUP BY year, answer
