WITH versions AS (
    SELECT customer AS id_client, nom, email, moment::DATE AS date_inscription, country AS pays
    FROM {{shared/screened_customers}}
    WHERE broken IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY received_on DESC, src_ord) = 1
)
SELECT v.*,
       CASE WHEN c.id_client IS NULL THEN 'inserted'
            WHEN (v.nom, v.email, v.date_inscription, v.pays)
                 IS DISTINCT FROM (c.nom, c.email, c.date_inscription, c.pays) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM versions v LEFT JOIN clientele c ON c.id_client = v.id_client
UNION ALL
SELECT *, 'unchanged' FROM {{dim_clients}} WHERE id_client NOT IN (SELECT id_client FROM versions)
