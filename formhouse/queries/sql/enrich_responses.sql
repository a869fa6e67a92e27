SELECT sheet_id, row_no, event, timestamp, date, tahun_acara, email_domain, tahun_angkatan_peserta
FROM enriched_rows
