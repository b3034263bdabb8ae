SELECT purchase AS id_achat,
       min(src_ord) AS kept_ord,
       count(*) - 1 AS nb_duplicates,
       count(DISTINCT (customer, moment::DATE, amount, product)) AS nb_versions,
       sum(amount) FILTER (src_ord > first_ord) AS montant_dropped
FROM {{shared/screened_purchases}}
WHERE broken IS NULL
GROUP BY purchase
HAVING count(*) > 1
