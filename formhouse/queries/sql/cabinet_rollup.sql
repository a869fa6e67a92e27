SELECT ['quarter', 'cabinet', NULL, 'total'][grouping(cabinet, quarter) + 1] AS level,
       cabinet, quarter,
       count(*) AS responses,
       count(DISTINCT event_name) AS events,
       count(DISTINCT nullif(instance_name, 'NA')) AS institutions,
       avg(rating) AS mean_overall,
       avg((rating >= 4)::INT) AS satisfied_share
FROM (SELECT *, date_trunc('quarter', held_at)::DATE AS quarter FROM rated_view)
GROUP BY ROLLUP (cabinet, quarter)
