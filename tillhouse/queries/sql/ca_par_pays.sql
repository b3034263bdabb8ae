SELECT pays,
       sum(montant) AS ca_total,
       avg(montant) AS panier_moyen,
       count(*) AS nb_achats,
       count(DISTINCT id_client) AS nb_clients
FROM achats JOIN clientele USING (id_client)
WHERE pays IS NOT NULL
GROUP BY pays
