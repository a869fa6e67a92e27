SELECT event,
       row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, instansi) AS position,
       instansi,
       count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
FROM stored_responses
WHERE instansi NOT IN ('', 'Na', 'NA')
GROUP BY event, instansi
QUALIFY position <= 3
