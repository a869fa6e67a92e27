WITH masked AS (
    SELECT plain.* REPLACE (hidden.nama_lengkap AS nama_lengkap, hidden.email AS email,
                            hidden.npm AS npm),
           [lower(trim(part, ' ')) FOR part IN [plain.nama_lengkap, plain.email, plain.npm]]
               AS person
    FROM enriched_rows plain
    JOIN mask_personal_data hidden USING (sheet_id, row_no)
)
SELECT * EXCLUDE (person),
       count(*) OVER repeats AS copies,
       count(DISTINCT person) OVER repeats AS identities,
       list(sheet_id) OVER repeats AS holders
FROM masked
WINDOW repeats AS (
    PARTITION BY load_timestamp, event, date, email_domain, tahun_angkatan_peserta,
        nama_lengkap, email, npm, instansi, program_studi, pekerjaan, nama_karya,
        kritik_dan_saran, keikutsertaan_lanjutan, kepuasan_terhadap_pemateri,
        kepuasan_terhadap_manajemen, kepuasan_terhadap_keseluruhan_acara,
        tingkat_kemenarikan_topik, kepuasan_terhadap_durasi, performa_mc, performa_moderator,
        extras
)
QUALIFY row_number() OVER (repeats ORDER BY sheet_id DESC, row_no DESC) = 1
