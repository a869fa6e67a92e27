SELECT field, typed, string_split(email, '@')[-1] AS domain, count(*) AS responses
FROM harmonized_rows
UNPIVOT (typed FOR field IN (instansi, program_studi))
GROUP BY ALL
