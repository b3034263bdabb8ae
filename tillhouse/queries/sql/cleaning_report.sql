WITH counts (dataset, initial, invalid, final) AS (
    SELECT 'clients', count(*), count(broken), count(*) FILTER (src_ord = first_ord)
    FROM {{shared/screened_customers}}
    UNION ALL
    SELECT 'achats', count(*), count(broken), count(*) FILTER (src_ord = first_ord)
    FROM {{shared/screened_purchases}}
)
SELECT dataset, initial AS nb_initial, invalid AS nb_invalid, initial - invalid AS nb_valid,
       initial - invalid - final AS nb_duplicates, final AS nb_final
FROM counts
