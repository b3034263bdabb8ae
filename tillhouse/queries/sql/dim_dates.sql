SELECT DISTINCT date_achat AS date, jour, mois, annee, jour_semaine, semaine, trimestre,
       dense_rank() OVER (ORDER BY date_achat) AS id_date
FROM {{calendar_parts}}
