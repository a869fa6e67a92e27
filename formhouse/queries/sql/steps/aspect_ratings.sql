SELECT *
FROM stored_responses
UNPIVOT (answer FOR aspect IN (
    kepuasan_terhadap_pemateri AS speaker,
    kepuasan_terhadap_manajemen AS management,
    kepuasan_terhadap_keseluruhan_acara AS overall_event,
    tingkat_kemenarikan_topik AS topic,
    kepuasan_terhadap_durasi AS duration,
    performa_mc AS mc,
    performa_moderator AS moderator
))
WHERE answer BETWEEN 1 AND 5
