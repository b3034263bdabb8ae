SELECT row_number() OVER (ORDER BY round(ca_total, 2) DESC, pays) AS rang, *
FROM {{ca_par_pays}}
