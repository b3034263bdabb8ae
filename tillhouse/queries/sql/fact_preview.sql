SELECT *, (SELECT count(*) FROM achats) AS nb_total
FROM {{fact_achats}}
ORDER BY id_achat
LIMIT 100
