WITH months AS (
    SELECT sum(montant) AS revenue, row_number() OVER (ORDER BY mois DESC) AS age
    FROM {{shared/labelled_purchases}}
    GROUP BY mois
)
SELECT 100 * (latest - previous) / nullif(previous, 0) AS taux_croissance_mensuel
FROM (
    SELECT max(revenue) FILTER (age = 1) AS latest, max(revenue) FILTER (age = 2) AS previous
    FROM months
)
