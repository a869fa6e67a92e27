WITH plain AS (
    SELECT DISTINCT sheet_id, row_no,
           nama_lengkap AS name, split_part(email, '@', 1) AS mailbox, npm AS number
    FROM harmonized_rows
)
SELECT sheet_id, row_no,
       if(name = '', 'NA', name[1] || repeat('*', length(name) - 2) || name[-1]) AS nama_lengkap,
       if(mailbox = '', 'NA', mailbox[1] || repeat('*', length(mailbox) - 2) || mailbox[-1])
           AS email,
       if(number = '', 'NA', number[1:2] || repeat('*', length(number) - 3) || number[-1]) AS npm
FROM plain
