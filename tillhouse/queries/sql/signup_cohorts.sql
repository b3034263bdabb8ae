WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohorte) AS nb_inscrits
    FROM (SELECT *, strftime(date_inscription, '%Y-%m') AS cohorte FROM clientele)
)
SELECT cohorte,
       date_diff('month', date_inscription, date_achat)::INT AS mois_ecoules,
       nb_inscrits,
       count(DISTINCT id_client) AS nb_clients,
       sum(montant) AS ca_total,
       100 * count(DISTINCT id_client) / nb_inscrits AS retention_pct
FROM achats JOIN members USING (id_client)
WHERE mois_ecoules >= 0
GROUP BY cohorte, mois_ecoules, nb_inscrits
