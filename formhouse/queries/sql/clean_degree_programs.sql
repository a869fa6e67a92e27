SELECT typed, cleaned, sum(responses)::BIGINT AS responses
FROM cleaned_labels
WHERE field = 'program_studi'
GROUP BY ALL
