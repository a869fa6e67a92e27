SELECT cabinet,
       row_number() OVER (
           PARTITION BY cabinet ORDER BY avg(rating) DESC, count(rating) DESC, event_name
       ) AS position,
       event_name, count(rating) AS rated, avg(rating) AS mean_overall
FROM rated_view
GROUP BY cabinet, event_name
HAVING rated >= 10
QUALIFY position <= 5
