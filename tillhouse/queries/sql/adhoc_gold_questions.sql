SELECT year(date_achat)::INT AS annee,
       quarter(date_achat)::INT AS trimestre,
       sum(montant) AS ca_total,
       count(*) AS nb_achats,
       count(DISTINCT produit) AS nb_produits,
       coalesce(sum(montant) FILTER (isodow(date_achat) >= 6), 0) AS ca_weekend,
       100 * sum(montant) / nullif(sum(sum(montant)) OVER (), 0) AS share_pct
FROM achats
GROUP BY annee, trimestre
