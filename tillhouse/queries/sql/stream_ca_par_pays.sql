SELECT * FROM {{ca_par_pays}}
