SELECT *, 100 * ca_total / nullif(sum(ca_total) OVER (PARTITION BY axe), 0) AS share_pct
FROM (
    SELECT 'produit' AS axe, produit AS label, ca_total FROM {{ca_par_produit}}
    UNION ALL
    SELECT 'pays', pays, ca_total FROM {{ca_par_pays}}
)
