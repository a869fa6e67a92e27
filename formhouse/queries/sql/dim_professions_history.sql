SELECT DISTINCT md5(profession_name) AS id, profession_name, date AS insert_date
FROM named_responses
