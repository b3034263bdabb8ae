WITH visits AS (
    SELECT id_client, date_trunc('month', date_achat) AS month, sum(montant) AS spent
    FROM achats
    GROUP BY ALL
), grouped AS (
    SELECT v.month, v.spent,
           CASE WHEN v.month = min(v.month) OVER (PARTITION BY v.id_client) THEN 'new'
                WHEN earlier.month IS NOT NULL THEN 'retained'
                ELSE 'returning' END AS kind
    FROM visits v
    LEFT JOIN visits earlier
           ON earlier.id_client = v.id_client AND earlier.month = v.month - INTERVAL 1 MONTH
)
SELECT strftime(month, '%Y-%m') AS mois,
       count(*) FILTER (kind = 'new') AS nb_nouveaux,
       count(*) FILTER (kind = 'retained') AS nb_fideles,
       count(*) FILTER (kind = 'returning') AS nb_reactives,
       coalesce(sum(spent) FILTER (kind = 'new'), 0) AS ca_nouveaux,
       coalesce(sum(spent) FILTER (kind = 'retained'), 0) AS ca_fideles,
       coalesce(sum(spent) FILTER (kind = 'returning'), 0) AS ca_reactives
FROM grouped
GROUP BY month
