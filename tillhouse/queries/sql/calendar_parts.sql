SELECT id_achat, date_achat,
       day(date_achat)::INT AS jour,
       month(date_achat)::INT AS mois,
       year(date_achat)::INT AS annee,
       dayname(date_achat) AS jour_semaine,
       week(date_achat)::INT AS semaine,
       quarter(date_achat)::INT AS trimestre
FROM achats
