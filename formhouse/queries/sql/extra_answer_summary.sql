WITH answers AS (
    SELECT extra.header AS question,
           lower(trim(extra.value, ' '))
               .regexp_replace('\S*[[:alnum:]]@[[:alnum:]-]+\.[[:alpha:]]\S*', '[email]', 'g')
               .regexp_replace('(\d[ -]?){8,}\d', '[phone]', 'g') AS answer,
           lower(trim(email, ' ')) AS address
    FROM (SELECT email, unnest(extras) AS extra FROM harmonized_rows)
)
SELECT question,
       row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, answer) AS position,
       answer,
       count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY question) AS share
FROM answers
WHERE answer <> ''
GROUP BY question, answer
QUALIFY position <= 5
    AND count(DISTINCT address) FILTER (regexp_full_match(address, '[^@]+@[^@]+')) >= 5
