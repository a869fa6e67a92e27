WITH counted AS (
    SELECT event_name,
           count(*) AS fact_rows,
           count(*) FILTER (instance_id || degree_program_id || profession_id IS NULL)
               AS null_key_rows,
           (SELECT count(*) FROM dim_events shown
            WHERE shown.event_name = known.event_name) AS cabinets,
           (SELECT count(*) FROM view_fact_rates_by_responses shown
            WHERE shown.event_name = known.event_name) AS view_rows
    FROM (SELECT DISTINCT event_name FROM named_responses) known
    JOIN fact_rates_by_responses ON event_id = md5(event_name)
    GROUP BY event_name
)
SELECT *,
       CASE WHEN cabinets = 0 THEN 'lost'
            WHEN cabinets > 1 THEN 'multiplied'
            WHEN null_key_rows > 0 THEN 'partial'
            ELSE 'complete' END AS status
FROM counted
