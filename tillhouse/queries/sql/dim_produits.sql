SELECT row_number() OVER (ORDER BY min(position)) AS id_produit, produit
FROM (SELECT produit, row_number() OVER (ORDER BY src_ord, id_achat) AS position FROM achats)
GROUP BY produit
