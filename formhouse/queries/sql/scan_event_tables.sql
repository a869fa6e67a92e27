SELECT date_trunc('month', date)::DATE AS month,
       count(DISTINCT event) AS events,
       count(*) AS responses,
       count(COLUMNS('^(nama_karya|(?:keikutsertaan|kepuasan|tingkat|performa)_.*)')) AS "filled_\1"
FROM stored_responses
GROUP BY month
