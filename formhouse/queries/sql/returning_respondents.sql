WITH active AS (
    SELECT DISTINCT respondent, date_trunc('quarter', date)::DATE AS quarter
    FROM respondent_days
),
members AS (
    SELECT respondent, min(quarter) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM active
    GROUP BY respondent
)
SELECT cohort, quarter, count(*) AS respondents, cohort_size, count(*) / cohort_size AS retention
FROM active
JOIN members USING (respondent)
GROUP BY cohort, quarter, cohort_size
