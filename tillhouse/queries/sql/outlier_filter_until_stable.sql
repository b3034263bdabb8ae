WITH RECURSIVE passes (produit, nb_rounds, amounts, initial) AS (
    SELECT produit, 0, list(montant), count(*)
    FROM achats
    WHERE produit IS NOT NULL
    GROUP BY produit
    UNION ALL
    SELECT produit, nb_rounds + 1, [amount FOR amount IN amounts IF amount <= cutoff], initial
    FROM (SELECT *, 2 * list_aggregate(amounts, 'quantile_cont', 0.99) AS cutoff FROM passes)
    WHERE list_max(amounts) > cutoff
)
SELECT produit, nb_rounds,
       2 * list_aggregate(amounts, 'quantile_cont', 0.99) AS cutoff,
       len(amounts) AS nb_kept,
       initial - len(amounts) AS nb_dropped,
       list_sum(amounts) AS ca_kept
FROM passes
QUALIFY nb_rounds = max(nb_rounds) OVER (PARTITION BY produit)
