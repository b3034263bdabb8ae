SELECT coalesce(c.id_client, a.id_client) AS id_client,
       c.id_client IS NOT NULL AS client_connu,
       pays,
       coalesce(sum(montant), 0) AS ca_total,
       count(id_achat) AS nb_achats,
       avg(montant) AS panier_moyen,
       count(DISTINCT produit) AS nb_produits,
       min(date_achat) AS premier_achat,
       max(date_achat) AS dernier_achat
FROM clientele c FULL JOIN achats a ON a.id_client = c.id_client
GROUP BY ALL
