WITH history AS {{dim_clients_history}}
SELECT id_achat, a.id_client, date_achat, montant, held.version, held.email, held.pays,
       latest.pays AS pays_actuel
FROM achats a
LEFT JOIN history held ON held.id_client = a.id_client
    AND coalesce(held.valid_from <= date_achat, true) AND coalesce(held.valid_to > date_achat, true)
LEFT JOIN history latest ON latest.id_client = a.id_client AND latest.valid_to IS NULL
