SELECT instance_name, degree_program_name, profession_name,
       count(*) AS responses,
       count(DISTINCT event_name) AS events,
       count(rating) AS rated,
       avg(rating) AS mean_overall
FROM rated_view
GROUP BY CUBE (instance_name, degree_program_name, profession_name)
