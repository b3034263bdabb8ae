SELECT montant_median, montant_std, montant_min, montant_max FROM {{kpis}}
