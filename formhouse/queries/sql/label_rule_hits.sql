WITH rewritten AS (
    SELECT rule_no, typed, sum(responses) AS hits
    FROM label_trace
    WHERE text <> previous
    GROUP BY ALL
)
SELECT rule_no, field,
       coalesce(sum(hits), 0)::BIGINT AS responses,
       count(typed) AS spellings,
       first(typed ORDER BY hits DESC, typed) AS top_spelling
FROM label_rules
LEFT JOIN rewritten USING (rule_no)
GROUP BY ALL
