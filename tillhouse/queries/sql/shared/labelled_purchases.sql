-- Silver purchases with the labels of their day, week and month.
SELECT *,
       strftime(date_achat, '%Y-%m-%d') AS jour,
       strftime(date_trunc('week', date_achat), '%Y-%m-%d/')
           || strftime(date_trunc('week', date_achat) + INTERVAL 6 DAY, '%Y-%m-%d') AS semaine,
       strftime(date_achat, '%Y-%m') AS mois
FROM achats
