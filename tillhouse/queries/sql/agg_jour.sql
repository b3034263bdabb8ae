SELECT date_achat AS date,
       sum(montant) AS ca_total,
       avg(montant) AS panier_moyen,
       count(*) AS nb_achats,
       count(DISTINCT id_client) AS nb_clients
FROM achats
GROUP BY date_achat
