WITH compared AS (
    SELECT header, known.alias AS nearest_alias, known.standard_header, sheets,
           list_distinct([lower(w) FOR w IN regexp_extract_all(header, '[A-Za-z0-9]+')]) AS ours,
           list_distinct([lower(w) FOR w IN regexp_extract_all(known.alias, '[A-Za-z0-9]+')])
               AS theirs
    FROM header_coverage
    JOIN header_aliases known ON treatment = 'extra'
)
SELECT header, nearest_alias, standard_header,
       len(list_intersect(ours, theirs)) / greatest(list_unique(ours || theirs), 1) AS similarity,
       sheets
FROM compared
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY header ORDER BY similarity DESC, nearest_alias) = 1
