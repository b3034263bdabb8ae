WITH delivered (dataset, received_on, broken, delay) AS (
    SELECT 'clients', received_on, broken, received_on - moment::DATE
    FROM {{shared/screened_customers}}
    UNION ALL
    SELECT 'achats', received_on, broken, received_on - moment::DATE
    FROM {{shared/screened_purchases}}
)
SELECT dataset, received_on, coalesce(broken, 'valid') AS outcome,
       count(*) AS nb_rows,
       avg(delay) AS avg_delay_days,
       max(delay)::INT AS max_delay_days
FROM delivered
GROUP BY dataset, received_on, outcome
