SELECT *, false AS is_new FROM stored_responses
UNION ALL BY NAME
SELECT *, true AS is_new FROM reloaded_layer
