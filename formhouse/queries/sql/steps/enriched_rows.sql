WITH accepted AS (
    SELECT *,
           if(regexp_matches(email, '^\d\d'), email[1:2],
              reverse(reverse(split_part(email, '@', 1))[4:5])) AS digits
    FROM harmonized_rows
    JOIN title_events USING (title)
    WHERE reject_reason IS NULL
)
SELECT * EXCLUDE (digits, time_text, layout, reject_reason),
       year(timestamp) AS tahun_acara,
       string_split(email, '@')[-1] AS email_domain,
       if(contains(email, 'student.unvela') AND regexp_full_match(digits, '\d*'),
          try_cast('20' || digits AS BIGINT), NULL) AS tahun_angkatan_peserta
FROM accepted
