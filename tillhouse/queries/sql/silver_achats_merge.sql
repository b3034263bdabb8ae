SELECT id_achat, id_client, date_achat, montant, produit, 'stored' AS origine FROM achats
UNION ALL
SELECT id_achat, id_client, date_achat, montant, produit, 'inserted'
FROM {{silver_achats}}
WHERE id_achat NOT IN (SELECT id_achat FROM achats)
