SELECT id_achat, id_client, date_achat, montant, produit, src_ord FROM achats
