SELECT event, timestamp::DATE AS day,
       count(*) AS responses,
       count(rating) AS rated,
       count(*) FILTER (rating <= 2) AS low_ratings,
       avg(rating) AS mean_overall,
       rated >= 10 AND low_ratings * 4 >= rated AS alert
FROM rated_responses
GROUP BY event, day
