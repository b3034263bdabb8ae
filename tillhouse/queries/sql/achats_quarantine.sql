SELECT src_ord, id_achat, id_client, date_achat, montant, produit,
       coalesce(broken, 'duplicate') AS reason,
       CASE WHEN broken IS NULL THEN first_ord END AS kept_ord
FROM {{shared/screened_purchases}}
WHERE src_ord IS DISTINCT FROM first_ord
