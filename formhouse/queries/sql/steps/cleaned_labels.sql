SELECT field, typed, domain, responses,
       coalesce(list_aggregate([
           upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(arg_max(text, step), '\pL+|\PL+')
       ], 'string_agg', ''), '') AS cleaned
FROM label_trace
GROUP BY field, typed, domain, responses
