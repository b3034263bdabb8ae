WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM {{shared/typed_customers}}
    WHERE customer IS NOT NULL
), stars AS (
    SELECT customer, min(customer) OVER (PARTITION BY folded) AS hub
    FROM accounts
    WHERE folded LIKE '%@%'
), links (one, other) AS (
    SELECT customer, hub FROM stars UNION SELECT hub, customer FROM stars
), reached (customer, origin) AS (
    SELECT customer, customer FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer WHERE origin < other
)
SELECT customer AS id_client,
       min(origin) AS id_groupe,
       count(*) OVER (PARTITION BY min(origin)) AS nb_comptes
FROM reached
GROUP BY customer
