WITH words AS (
    SELECT event, rating,
           unnest(list_distinct([
               lower(run) FOR run IN regexp_extract_all(kritik_dan_saran, '\pL+')
               IF length(run) >= 4
           ])) AS word
    FROM rated_responses
)
SELECT event,
       row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, word) AS position,
       word, count(*) AS comments, avg(rating) AS mean_overall
FROM words
GROUP BY event, word
QUALIFY position <= 10
