SELECT pays, annee, trimestre,
       row_number() OVER (
           PARTITION BY pays, annee, trimestre ORDER BY round(sum(montant), 2) DESC, produit
       ) AS rang,
       produit,
       sum(montant) AS ca_total,
       count(*) AS nb_achats,
       count(DISTINCT id_client) AS nb_clients
FROM {{fact_achats}} facts JOIN {{calendar_parts}} calendar USING (id_achat)
WHERE pays IS NOT NULL AND produit IS NOT NULL
GROUP BY pays, annee, trimestre, produit
QUALIFY rang <= 5
