SELECT src_ord, purchase AS id_achat, customer AS id_client, moment AS date_achat,
       amount AS montant, product AS produit, received_on
FROM {{shared/typed_purchases}}
