WITH paired AS (
    SELECT event,
           list_filter(list_zip(
               ['speaker', 'management', 'overall_event', 'duration', 'topic', 'mc', 'moderator'],
               [kepuasan_terhadap_pemateri, kepuasan_terhadap_manajemen,
                kepuasan_terhadap_keseluruhan_acara, kepuasan_terhadap_durasi,
                tingkat_kemenarikan_topik, performa_mc, performa_moderator]
           ), lambda pair: pair[2] BETWEEN 1 AND 5) AS pairs
    FROM stored_responses
),
answers AS (
    SELECT event, [p[1] FOR p IN pairs] AS questions, [p[2] FOR p IN pairs] AS ratings,
           unnest(pairs) AS pair
    FROM paired
    WHERE len(pairs) > 1
),
items AS (
    SELECT event, questions, count(*) AS responses,
           var_pop(pair[2]) AS item_variance,
           var_pop(list_sum(ratings)) AS score_variance,
           avg((list_unique(ratings) = 1)::INT) AS uniform
    FROM answers
    GROUP BY event, questions, pair[1]
)
SELECT event, questions, responses,
       count(*) / (count(*) - 1) * (1 - sum(item_variance) / nullif(max(score_variance), 0))
           AS alpha,
       max(uniform) AS uniform_share
FROM items
GROUP BY event, questions, responses
QUALIFY row_number() OVER (PARTITION BY event ORDER BY responses DESC, questions) = 1
