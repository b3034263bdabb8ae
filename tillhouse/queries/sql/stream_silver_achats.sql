SELECT purchase AS id_achat, customer AS id_client, moment::DATE AS date_achat,
       amount AS montant, product AS produit, src_ord
FROM {{shared/typed_purchases}}
WHERE purchase IS NOT NULL AND customer IS NOT NULL
  AND amount BETWEEN 0 AND (SELECT coalesce(2 * quantile_cont(montant, 0.99), 'inf') FROM achats)
  AND moment BETWEEN TIMESTAMP '2015-03-18 12:00:00' AND TIMESTAMP '2025-03-15 12:00:00'
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY purchase)
