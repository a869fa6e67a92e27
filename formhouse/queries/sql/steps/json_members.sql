WITH members AS (
    SELECT line_id, event, load_timestamp, member.id AS place, member.key, member.type AS kind,
           member.value ->> '$' AS text
    FROM json_lines, json_each(if(json_valid(record), record, '{}')) member
)
SELECT *,
       if(kind = 'VARCHAR' AND regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001',
          try_cast(text AS DATE), NULL) AS day,
       if(kind = 'VARCHAR' AND regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d')
              AND text >= '0001',
          try_strptime(text, '%Y-%m-%dT%H:%M:%S'), NULL) AS moment
FROM members
