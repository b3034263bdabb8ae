SELECT mois,
       sum(montant) AS ca_total,
       coalesce(sum(montant) FILTER (pays IS NOT NULL), 0) AS ca_avec_pays,
       coalesce(sum(montant) FILTER (c.id_client IS NOT NULL AND pays IS NULL), 0) AS ca_sans_pays,
       coalesce(sum(montant) FILTER (c.id_client IS NULL), 0) AS ca_sans_client,
       count(DISTINCT a.id_client) FILTER (c.id_client IS NULL) AS nb_clients_inconnus,
       coalesce(sum(montant) FILTER (produit IS NULL), 0) AS ca_sans_produit
FROM {{shared/labelled_purchases}} a LEFT JOIN clientele c ON c.id_client = a.id_client
GROUP BY mois
