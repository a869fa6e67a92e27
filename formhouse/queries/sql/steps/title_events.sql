SELECT title,
       coalesce(list_aggregate([
           if(regexp_matches(run, '\pL'), upper(run[1]) || lower(run[2:]), run)
           FOR run IN regexp_extract_all(base, '\pL+|\PL+')
       ], 'string_agg', ''), '') AS event,
       base.lower().replace(' -', '').replace('''', '').replace('/', '_')
           .replace('(', '').replace(')', '').replace(' ', '_') AS event_slug
FROM title_bases
