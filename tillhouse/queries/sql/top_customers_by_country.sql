SELECT pays,
       row_number() OVER (PARTITION BY pays ORDER BY round(sum(montant), 2) DESC, id_client)
           AS rang,
       id_client, nom,
       sum(montant) AS ca_total,
       count(*) AS nb_achats,
       100 * sum(montant) / nullif(sum(sum(montant)) OVER (PARTITION BY pays), 0) AS share_pct
FROM achats JOIN clientele USING (id_client)
WHERE pays IS NOT NULL
GROUP BY pays, id_client, nom
QUALIFY rang <= 10
