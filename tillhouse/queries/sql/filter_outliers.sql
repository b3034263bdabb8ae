SELECT src_ord, purchase AS id_achat, customer AS id_client, date_achat, amount AS montant,
       produit, received_on
FROM {{shared/screened_purchases}}
WHERE coalesce(broken, '') NOT IN ('missing', 'negative', 'outlier')
