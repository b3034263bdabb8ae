SELECT * FROM {{fact_achats}}
