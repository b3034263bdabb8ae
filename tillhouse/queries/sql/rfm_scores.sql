SELECT * EXCLUDE (buyers),
       (1 + 5 * (rank() OVER (ORDER BY recence_jours DESC) - 1) // buyers)::INT AS score_r,
       (1 + 5 * (rank() OVER (ORDER BY nb_achats) - 1) // buyers)::INT AS score_f,
       (1 + 5 * (rank() OVER (ORDER BY round(ca_total, 2)) - 1) // buyers)::INT AS score_m
FROM (
    SELECT id_client, (DATE '2025-03-15' - max(date_achat))::INT AS recence_jours,
           count(*) AS nb_achats, sum(montant) AS ca_total, count(*) OVER () AS buyers
    FROM achats
    GROUP BY id_client
)
