SELECT * FROM dim_events
