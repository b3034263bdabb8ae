SELECT *, count(*) OVER () AS nb_rows
FROM (SELECT * FROM {{fact_achats}} ORDER BY id_achat LIMIT 1000 OFFSET 1000)
