SELECT * EXCLUDE (annee_mois, annee_semaine) FROM {{fact_achats}}
