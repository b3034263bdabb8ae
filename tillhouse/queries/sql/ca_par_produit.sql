SELECT produit,
       sum(montant) AS ca_total,
       count(*) AS nb_achats,
       avg(montant) AS panier_moyen,
       row_number() OVER (ORDER BY round(sum(montant), 2) DESC, produit) AS rang
FROM achats
WHERE produit IS NOT NULL
GROUP BY produit
