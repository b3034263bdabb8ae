SELECT montant_moyen_par_client FROM {{kpis}}
