SELECT id_achat, id_client, date_achat, montant, produit, nom, email, date_inscription, pays,
       mois AS annee_mois, semaine AS annee_semaine
FROM {{shared/labelled_purchases}} LEFT JOIN clientele USING (id_client)
