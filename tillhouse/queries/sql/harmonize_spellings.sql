WITH labels AS (
    SELECT 'produit' AS axe, produit AS label, count(*) AS nb_rows, sum(montant) AS ca_total
    FROM achats GROUP BY produit
    UNION ALL
    SELECT 'pays', pays, count(DISTINCT id_client), coalesce(sum(montant), 0)
    FROM clientele LEFT JOIN achats USING (id_client) GROUP BY pays
)
SELECT axe, label,
       first_value(label) OVER (name ORDER BY nb_rows DESC, label) AS canonical,
       nb_rows, ca_total,
       sum(ca_total) OVER name AS ca_canonical
FROM labels
WHERE label IS NOT NULL
WINDOW name AS (PARTITION BY axe, nfc_normalize(lower(trim(label, ' '))))
