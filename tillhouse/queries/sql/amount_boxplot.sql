WITH box AS (
    SELECT quantile_cont(montant, 0.25) AS q1, median(montant) AS median,
           quantile_cont(montant, 0.75) AS q3
    FROM achats
)
SELECT (SELECT q1 FROM box) AS q1, (SELECT median FROM box) AS median, (SELECT q3 FROM box) AS q3,
       min(montant) FILTER (inside) AS whisker_low,
       max(montant) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS nb_outliers
FROM (
    SELECT montant,
           montant BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM box)
                       AND (SELECT q3 + 1.5 * (q3 - q1) FROM box) AS inside
    FROM achats
)
