WITH counted AS (
    SELECT sheet_id,
           count(row_no) AS rows_read,
           count(*) FILTER (reject_reason = 'missing') AS missing_time,
           count(*) FILTER (reject_reason = 'unreadable') AS unreadable_time,
           count(layout) FILTER (copies IS NULL) AS repeats_removed,
           count(copies) AS rows_kept
    FROM (SELECT sheet_id FROM sheet_rows UNION SELECT id FROM eligible_files)
    LEFT JOIN parse_response_times USING (sheet_id)
    LEFT JOIN dedupe_responses USING (sheet_id, row_no)
    GROUP BY sheet_id
)
SELECT sheet_id,
       CASE WHEN sheet_id IN (SELECT id FROM eligible_files) THEN 'eligible'
            WHEN sheet_id IN (SELECT id FROM form_files) THEN 'ineligible'
            ELSE 'unlisted' END AS listing,
       * EXCLUDE (sheet_id)
FROM counted
