SELECT coalesce(sum(montant), 0) AS ca_total,
       count(*) AS nb_achats_total,
       avg(montant) AS panier_moyen,
       count(DISTINCT id_client) AS nb_clients_uniques,
       (SELECT avg(spent) FROM (SELECT sum(montant) AS spent FROM achats GROUP BY id_client))
           AS montant_moyen_par_client,
       {{kpi_monthly_growth}} AS taux_croissance_mensuel,
       median(montant) AS montant_median,
       stddev_samp(montant) AS montant_std,
       min(montant) AS montant_min,
       max(montant) AS montant_max
FROM achats
