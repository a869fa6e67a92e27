WITH placed AS (
    SELECT sheet_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM (SELECT DISTINCT sheet_id, row_no, cells FROM input_rows)
)
SELECT sheet_id, row_no, place,
       coalesce(standard_header, cell.header) AS header,
       cell.value AS value,
       if(regexp_full_match(trim(cell.value, ' '), '-?\d{1,9}(\.\d+)?'),
          try_cast(cell.value AS DOUBLE), NULL) AS number
FROM placed
LEFT JOIN header_aliases ON header_aliases.alias = cell.header
WHERE cell.header <> ''
  AND NOT regexp_matches(cell.header, 'Follow|follow|Merge|merge|Presensi|presensi|no')
