SELECT purchase AS id_achat, customer AS id_client, moment::DATE AS date_achat,
       amount AS montant, product AS produit, src_ord
FROM {{shared/screened_purchases}}
WHERE src_ord = first_ord
