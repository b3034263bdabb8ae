SELECT produit, mois, ca_total,
       lag(mois) OVER history AS mois_precedent,
       lag(ca_total) OVER history AS ca_precedent,
       100 * (ca_total - ca_precedent) / nullif(ca_precedent, 0) AS taux_croissance
FROM (
    SELECT produit, mois, round(sum(montant), 2) AS ca_total
    FROM {{shared/labelled_purchases}}
    WHERE produit IS NOT NULL
    GROUP BY produit, mois
)
WINDOW history AS (PARTITION BY produit ORDER BY mois)
