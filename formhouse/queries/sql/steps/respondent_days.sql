SELECT lower(trim(email, ' ')) AS respondent, *
FROM harmonized_rows
WHERE reject_reason IS NULL AND regexp_full_match(respondent, '[^@]+@[^@]+')
