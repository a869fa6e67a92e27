SELECT sheet_id, row_no, event, event_slug, timestamp, date, nama_lengkap, email, npm,
       institution.cleaned AS instansi,
       programme.cleaned AS program_studi,
       CASE WHEN pekerjaan IN ('Guru', 'Dosen') THEN 'Dosen/Guru'
            WHEN pekerjaan = 'Lainnya' THEN 'Umum'
            ELSE pekerjaan END AS pekerjaan,
       nama_karya, kritik_dan_saran, keikutsertaan_lanjutan,
       coalesce(trunc(COLUMNS('^((?:kepuasan|tingkat|performa)_.*)')), 0)::BIGINT AS "\1",
       tahun_acara, email_domain,
       coalesce(tahun_angkatan_peserta, 0) AS tahun_angkatan_peserta,
       extras, load_timestamp
FROM surviving_rows response
JOIN cleaned_labels institution
  ON (institution.field, institution.typed, institution.domain)
   = ('instansi', response.instansi, email_domain)
JOIN cleaned_labels programme
  ON (programme.field, programme.typed, programme.domain)
   = ('program_studi', response.program_studi, email_domain)
