WITH achats AS {{silver_achats}}, clientele AS {{silver_clients}}
SELECT * FROM {{ca_par_pays}}
