SELECT *,
       event.lower().replace(' -', '').replace('''', '').replace('/', '_')
            .replace('(', '').replace(')', '').replace(' ', '_') AS event_slug
FROM stored_responses
