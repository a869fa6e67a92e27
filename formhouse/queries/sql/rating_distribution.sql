SELECT event, aspect, rating,
       count(*) FILTER (answer = rating) AS responses,
       responses / count(*) AS share
FROM (SELECT *, unnest(generate_series(1, 5)) AS rating FROM aspect_ratings)
GROUP BY event, aspect, rating
