SELECT field, typed, coalesce(email_domain, '@') AS domain, count(*) AS responses,
       list(DISTINCT event) AS held_by
FROM stored_responses
UNPIVOT (typed FOR field IN (instansi, program_studi))
GROUP BY field, typed, domain
