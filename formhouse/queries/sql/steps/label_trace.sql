WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY rule_no) AS step
    FROM label_rules
),
trace AS (
    SELECT field, typed, domain, responses, 0::BIGINT AS step, NULL::BIGINT AS rule_no,
           NULL::VARCHAR AS previous,
           trim(lower(regexp_replace(typed, '[^A-Za-z0-9]+', ' ', 'g'))) AS text
    FROM typed_labels
    UNION ALL
    SELECT rule.field, typed, domain, responses, rule.step, rule.rule_no, text,
           CASE WHEN rule.email_domain <> domain THEN text
                WHEN kind = 'exact' AND text = pattern THEN replacement
                WHEN kind = 'text' THEN replace(text, pattern, replacement)
                WHEN kind = 'regex'
                    THEN regexp_replace(text, pattern, replace(replacement, '\', '\\'), 'g')
                ELSE text END
    FROM trace
    JOIN numbered rule ON rule.field = trace.field AND rule.step = trace.step + 1
)
SELECT * FROM trace
