WITH pieces AS (
    SELECT DISTINCT event,
           regexp_extract_all(
               lower(event),
               '[^\t-\r \[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+|(?s:.)'
           ) AS words
    FROM cleansed_layer
)
SELECT response.*,
       if(contains(lower(event), 'talkshow lentora fest'), 'Talkshow Lentora Fest',
          coalesce(list_aggregate([upper(w[1]) || w[2:] FOR w IN words], 'string_agg', ''), ''))
           AS event_name,
       if(instansi = 'Na', 'NA', instansi) AS instance_name,
       if(program_studi = 'Na', 'NA', program_studi) AS degree_program_name,
       pekerjaan AS profession_name
FROM cleansed_layer response
JOIN pieces USING (event)
