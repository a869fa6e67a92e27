SELECT event_name, cabinet, held_at, count(*) AS responses,
       avg(speaker_rates) FILTER (speaker_rates BETWEEN 1 AND 5) AS mean_speaker,
       avg(management_rates) FILTER (management_rates BETWEEN 1 AND 5) AS mean_management,
       avg(rating) AS mean_overall_event,
       avg(duration_rates) FILTER (duration_rates BETWEEN 1 AND 5) AS mean_duration,
       avg(topic_rates) FILTER (topic_rates BETWEEN 1 AND 5) AS mean_topic,
       avg(mc_rates) FILTER (mc_rates BETWEEN 1 AND 5) AS mean_mc,
       avg(moderator_rates) FILTER (moderator_rates BETWEEN 1 AND 5) AS mean_moderator,
       avg(CASE lower(trim(revisit_expectation, ' '))
               WHEN 'ya' THEN 1 WHEN 'mungkin' THEN 0 WHEN 'tidak' THEN 0 END) AS revisit_share
FROM rated_view
GROUP BY ALL
