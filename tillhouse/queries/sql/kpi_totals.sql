SELECT ca_total, nb_achats_total, panier_moyen FROM {{kpis}}
