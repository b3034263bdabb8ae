SELECT line_id AS src_ord,
       CASE WHEN id_achat NOT IN {{shared/missing_tokens}} THEN id_achat END AS id_achat,
       CASE WHEN id_client NOT IN {{shared/missing_tokens}} THEN id_client END AS id_client,
       CASE WHEN date_achat NOT IN {{shared/missing_tokens}} THEN date_achat END AS date_achat,
       CASE WHEN montant NOT IN {{shared/missing_tokens}} THEN montant END AS montant,
       CASE WHEN produit NOT IN {{shared/missing_tokens}} THEN produit END AS produit
FROM {{bronze_ingest}}
WHERE dataset = 'achats' AND NOT malformed
