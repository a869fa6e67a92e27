SELECT id, event_name, cabinet,
       min(insert_date) OVER (PARTITION BY event_name) AS held_at,
       max(insert_date) OVER (PARTITION BY event_name) AS last_responded_feedback_at
FROM dim_events_history
QUALIFY insert_date = held_at
