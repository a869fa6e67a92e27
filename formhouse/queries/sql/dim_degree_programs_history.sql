SELECT DISTINCT md5(degree_program_name) AS id, degree_program_name, date AS insert_date
FROM named_responses
