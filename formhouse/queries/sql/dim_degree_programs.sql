SELECT id, degree_program_name, max(insert_date) AS last_modified_at
FROM dim_degree_programs_history
GROUP BY ALL
