SELECT id_achat, jour, semaine, mois FROM {{shared/labelled_purchases}}
