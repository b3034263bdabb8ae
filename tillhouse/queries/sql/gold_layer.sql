SELECT 'fact_achats' AS table_name, count(*) AS nb_rows, coalesce(sum(montant), 0) AS ca_total
FROM {{fact_achats}}
UNION ALL SELECT 'kpis', count(*), coalesce(sum(ca_total), 0) FROM {{kpis}}
UNION ALL SELECT 'dim_clients', count(*), NULL FROM {{dim_clients}}
UNION ALL SELECT 'dim_produits', count(*), NULL FROM {{dim_produits}}
UNION ALL SELECT 'dim_dates', count(*), NULL FROM {{dim_dates}}
UNION ALL SELECT 'agg_jour', count(*), coalesce(sum(ca_total), 0) FROM {{agg_jour}}
UNION ALL SELECT 'agg_semaine', count(*), coalesce(sum(ca_total), 0) FROM {{agg_semaine}}
UNION ALL SELECT 'agg_mois', count(*), coalesce(sum(ca_total), 0) FROM {{agg_mois}}
UNION ALL SELECT 'ca_par_pays', count(*), coalesce(sum(ca_total), 0) FROM {{ca_par_pays}}
