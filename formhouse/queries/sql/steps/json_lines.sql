-- DuckDB's parser lets trailing commas, NaN and Infinity pass, so those are ruled out apart.
SELECT DISTINCT *
FROM load_records
WHERE json_valid(record)
  AND regexp_matches(record, '^\s*\{')
  AND NOT regexp_matches(
      regexp_replace(record, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
  )
