WITH keyed AS (
    SELECT timestamp,
           md5(event_name) AS event_id,
           md5(instance_name) AS instance_id,
           md5(degree_program_name) AS degree_program_id,
           md5(profession_name) AS profession_id,
           tahun_angkatan_peserta AS student_year,
           keikutsertaan_lanjutan AS revisit_expectation,
           kritik_dan_saran AS feedback_comments,
           kepuasan_terhadap_pemateri AS speaker_rates,
           kepuasan_terhadap_manajemen AS management_rates,
           kepuasan_terhadap_keseluruhan_acara AS overall_event_rates,
           kepuasan_terhadap_durasi AS duration_rates,
           tingkat_kemenarikan_topik AS topic_rates,
           performa_mc AS mc_rates,
           performa_moderator AS moderator_rates
    FROM named_responses
)
SELECT DISTINCT *, COLUMNS('(.*_rates)')::DOUBLE AS "avg_\1"
FROM keyed
