WITH last_cells AS (
    SELECT *,
           contains(header, 'Pemaparan materi oleh') AS is_talk,
           header NOT IN (SELECT header FROM standard_headers)
               AND NOT contains(header, 'Pemaparan materi oleh ') AS is_extra
    FROM renamed_cells
    QUALIFY place = max(place) OVER (PARTITION BY sheet_id, row_no, header)
),
answers AS (
    SELECT sheet_id, row_no,
           map(list(header), list(value)) AS texts,
           map(list(header), list(number)) AS numbers,
           bool_or(is_talk) AS has_talks,
           round_even(avg(number) FILTER (is_talk), 0) AS talk_mean,
           list({'header': header, 'value': value} ORDER BY header) FILTER (is_extra) AS others
    FROM last_cells
    GROUP BY sheet_id, row_no
)
SELECT timed_rows.* EXCLUDE (cells),
       texts['Timestamp'] AS time_text,
       coalesce(texts['Nama Lengkap'], 'NA') AS nama_lengkap,
       coalesce(texts['Email'], 'NA') AS email,
       coalesce(texts['NPM'], 'NA') AS npm,
       coalesce(texts['Instansi'], 'NA') AS instansi,
       coalesce(texts['Program Studi'], 'NA') AS program_studi,
       coalesce(texts['Pekerjaan'], 'NA') AS pekerjaan,
       coalesce(texts['Nama Karya'], 'NA') AS nama_karya,
       coalesce(texts['Kritik dan Saran'], 'NA') AS kritik_dan_saran,
       coalesce(texts['Keikutsertaan Lanjutan'], 'NA') AS keikutsertaan_lanjutan,
       if(has_talks, talk_mean, numbers['Kepuasan terhadap Pemateri'])
           AS kepuasan_terhadap_pemateri,
       numbers['Kepuasan terhadap Manajemen'] AS kepuasan_terhadap_manajemen,
       numbers['Kepuasan terhadap Keseluruhan Acara'] AS kepuasan_terhadap_keseluruhan_acara,
       numbers['Tingkat Kemenarikan Topik'] AS tingkat_kemenarikan_topik,
       numbers['Kepuasan terhadap Durasi'] AS kepuasan_terhadap_durasi,
       numbers['Performa MC'] AS performa_mc,
       numbers['Performa Moderator'] AS performa_moderator,
       coalesce(others, []) AS extras
FROM timed_rows
LEFT JOIN answers USING (sheet_id, row_no)
