WITH achats AS (SELECT * FROM {{read_published_fact}} WHERE montant IS NOT NULL)
SELECT produit, ca_total, nb_achats, panier_moyen,
       100 * ca_total / nullif(sum(ca_total) OVER (), 0) AS share_pct,
       rang
FROM {{ca_par_produit}}
