SELECT *
FROM (VALUES
    ('Timestamp', false), ('Nama Lengkap', false), ('Email', false), ('NPM', false),
    ('Instansi', false), ('Program Studi', false), ('Pekerjaan', false), ('Nama Karya', false),
    ('Kritik dan Saran', false), ('Keikutsertaan Lanjutan', false),
    ('Kepuasan terhadap Pemateri', true), ('Kepuasan terhadap Manajemen', true),
    ('Kepuasan terhadap Keseluruhan Acara', true), ('Tingkat Kemenarikan Topik', true),
    ('Kepuasan terhadap Durasi', true), ('Performa MC', true), ('Performa Moderator', true)
) AS headers(header, is_rating)
