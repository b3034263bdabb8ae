WITH customers AS {{shared/typed_customers}},
purchases AS {{shared/typed_purchases}},
fields AS (
    SELECT 'clients' AS dataset,
           unnest(['id_client', 'nom', 'email', 'date_inscription', 'pays']) AS column_name
    UNION ALL
    SELECT 'achats', unnest(['id_achat', 'id_client', 'date_achat', 'montant', 'produit'])
), cells (dataset, column_name, text, unreadable) AS (
    SELECT 'clients', 'id_client', id_client, customer IS NULL FROM customers
    UNION ALL SELECT 'clients', 'nom', nom, false FROM customers
    UNION ALL SELECT 'clients', 'email', email, false FROM customers
    UNION ALL SELECT 'clients', 'date_inscription', date_inscription, moment IS NULL FROM customers
    UNION ALL SELECT 'clients', 'pays', pays, false FROM customers
    UNION ALL SELECT 'achats', 'id_achat', id_achat, purchase IS NULL FROM purchases
    UNION ALL SELECT 'achats', 'id_client', id_client, customer IS NULL FROM purchases
    UNION ALL SELECT 'achats', 'date_achat', date_achat, moment IS NULL FROM purchases
    UNION ALL SELECT 'achats', 'montant', montant, amount IS NULL FROM purchases
    UNION ALL SELECT 'achats', 'produit', produit, false FROM purchases
), valued AS (
    SELECT *, CASE WHEN text NOT IN {{shared/missing_tokens}} THEN text END AS value FROM cells
)
SELECT dataset, column_name,
       count(unreadable) AS nb_rows,
       count(unreadable) - count(value) AS nb_missing,
       count(value) FILTER (unreadable) AS nb_unreadable,
       count(DISTINCT value) AS nb_distinct,
       max(length(value))::INT AS max_length
FROM fields LEFT JOIN valued USING (dataset, column_name)
GROUP BY dataset, column_name
