-- typed_labels = stored_labels
SELECT field, typed AS stored, cleaned,
       sum(responses)::BIGINT AS responses,
       list_unique(flatten(list(held_by)))::BIGINT AS events
FROM cleaned_labels
JOIN typed_labels USING (field, typed, domain, responses)
WHERE cleaned <> typed
GROUP BY field, typed, cleaned
