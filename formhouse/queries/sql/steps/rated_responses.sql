SELECT *,
       if(kepuasan_terhadap_keseluruhan_acara BETWEEN 1 AND 5,
          kepuasan_terhadap_keseluruhan_acara, NULL) AS rating
FROM stored_responses
