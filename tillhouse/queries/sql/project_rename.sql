SELECT pays AS "Pays", ca_total AS "CA Total (€)", panier_moyen AS "Panier Moyen (€)",
       nb_achats AS "Nombre d'achats", nb_clients AS "Nombre de clients"
FROM {{ca_par_pays}}
