WITH days AS (
    SELECT unnest(generate_series(min(date_achat), max(date_achat), INTERVAL 1 DAY))::DATE AS date
    FROM achats
), spans AS (
    SELECT date,
           coalesce(sum(montant) FILTER (date_achat = date), 0) AS ca_jour,
           coalesce(sum(montant) FILTER (date_achat > date - 7), 0) AS ca_7j,
           coalesce(sum(montant), 0) AS ca_30j,
           count(DISTINCT id_client) AS nb_clients_30j
    FROM days LEFT JOIN achats ON date_achat BETWEEN date - 29 AND date
    GROUP BY date
)
SELECT date, ca_jour, ca_7j, ca_30j,
       sum(ca_jour) OVER (PARTITION BY year(date) ORDER BY date) AS ca_annee,
       nb_clients_30j
FROM spans
