WITH sales AS (SELECT * FROM {{fact_achats}} WHERE pays IS NOT NULL),
months AS (SELECT pays, annee_mois, round(sum(montant), 2) AS revenue FROM sales GROUP BY ALL),
growth AS (
    SELECT pays, revenue AS latest, lead(revenue) OVER newest_first AS previous
    FROM months
    WINDOW newest_first AS (PARTITION BY pays ORDER BY annee_mois DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT pays,
       sum(montant) AS ca_total,
       count(*) AS nb_achats_total,
       avg(montant) AS panier_moyen,
       count(DISTINCT id_client) AS nb_clients_uniques,
       sum(montant) / count(DISTINCT id_client) AS montant_moyen_par_client,
       any_value(100 * (latest - previous) / nullif(previous, 0)) AS taux_croissance_mensuel,
       median(montant) AS montant_median,
       stddev_samp(montant) AS montant_std,
       min(montant) AS montant_min,
       max(montant) AS montant_max
FROM sales JOIN growth USING (pays)
GROUP BY pays
