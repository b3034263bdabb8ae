SELECT grain, periode,
       row_number() OVER (PARTITION BY grain ORDER BY periode) AS rang,
       sum(montant) AS ca_total,
       count(*) AS nb_achats
FROM (
    SELECT montant, unnest(['jour', 'semaine', 'mois']) AS grain,
           unnest([jour, semaine, mois]) AS periode
    FROM {{shared/labelled_purchases}}
)
GROUP BY grain, periode
