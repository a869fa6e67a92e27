SELECT md5(event_name) AS id, event_name, cabinet.name AS cabinet, date AS insert_date
FROM (SELECT DISTINCT event_name, date, tahun_acara FROM named_responses)
JOIN cabinet ON end_year = tahun_acara
