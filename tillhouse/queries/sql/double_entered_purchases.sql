SELECT id_client, date_achat, montant, produit,
       min(id_achat) AS premier_id_achat,
       count(*) AS nb_achats,
       sum(montant) - montant AS ca_en_double
FROM achats
GROUP BY id_client, date_achat, montant, produit
HAVING count(*) > 1
