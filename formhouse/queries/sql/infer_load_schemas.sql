WITH named AS (
    SELECT *,
           regexp_replace(key, '[^A-Za-z0-9\t-\r\x{85}\pZ]', '', 'g').lower().replace(' ', '_')
               AS column_name
    FROM json_members
    QUALIFY place = max(place) OVER (PARTITION BY line_id, column_name)
),
counted AS (
    SELECT event, load_timestamp, column_name,
           count(*) FILTER (kind <> 'NULL') AS filled,
           count(*) FILTER (kind = 'BOOLEAN') AS booleans,
           count(try_cast(text AS BIGINT)) FILTER (kind IN ('BIGINT', 'UBIGINT')) AS integers,
           count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
           count(day) AS days,
           count(moment) AS moments
    FROM named
    GROUP BY ALL
)
SELECT event, load_timestamp, column_name,
       CASE filled WHEN 0 THEN 'string' WHEN booleans THEN 'boolean' WHEN integers THEN 'bigint'
                   WHEN numbers THEN 'double' WHEN days THEN 'date' WHEN moments THEN 'timestamp'
                   ELSE 'string' END AS data_type,
       filled
FROM counted
