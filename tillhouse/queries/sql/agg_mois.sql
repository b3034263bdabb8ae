SELECT mois,
       sum(montant) AS ca_total,
       avg(montant) AS panier_moyen,
       count(*) AS nb_achats,
       count(DISTINCT id_client) AS nb_clients
FROM {{shared/labelled_purchases}}
GROUP BY mois
