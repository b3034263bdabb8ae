SELECT grouping(pays, produit, annee_mois)::INT AS niveau, pays, produit, annee_mois AS mois,
       sum(montant) AS ca_total,
       avg(montant) AS panier_moyen,
       count(*) AS nb_achats,
       count(DISTINCT id_client) AS nb_clients
FROM {{fact_achats}}
GROUP BY CUBE (pays, produit, annee_mois)
HAVING count(*) > 0
