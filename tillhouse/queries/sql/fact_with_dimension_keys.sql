SELECT id_achat, id_client, id_produit, id_date, montant
FROM achats
JOIN {{dim_produits}} products ON products.produit IS NOT DISTINCT FROM achats.produit
JOIN {{dim_dates}} dates ON dates.date = achats.date_achat
