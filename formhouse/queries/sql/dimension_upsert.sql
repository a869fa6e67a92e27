WITH members AS (
    SELECT unnest(['instances', 'degree_programs', 'professions']) AS dimension,
           unnest([instance_name, degree_program_name, profession_name]) AS name,
           date,
           load_timestamp <= TIMESTAMP '2024-06-03 03:00:00' AS is_old
    FROM named_responses
)
SELECT dimension, name, md5(name) AS id, max(date) AS last_modified_at,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted'
            WHEN max(date) > max(date) FILTER (is_old) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM members
GROUP BY dimension, name
