SELECT * FROM stored_responses
