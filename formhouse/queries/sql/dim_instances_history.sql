SELECT DISTINCT md5(instance_name) AS id, instance_name, date AS insert_date
FROM named_responses
