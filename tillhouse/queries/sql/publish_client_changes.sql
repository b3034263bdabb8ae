WITH old AS (
    SELECT id_client, count(*) AS copies, any_value([nom, email, signup_text, pays]) AS fields
    FROM {{shared/parsed_documents}}
    WHERE collection = 'gold_dim_clients' AND id_client IS NOT NULL
    GROUP BY id_client
)
SELECT coalesce(c.id_client, old.id_client) AS id_client,
       CASE WHEN old.id_client IS NULL THEN 'insert'
            WHEN c.id_client IS NULL THEN 'delete'
            WHEN copies > 1 OR fields IS DISTINCT FROM [nom, email, date_inscription::VARCHAR, pays]
                 THEN 'replace' END AS action,
       coalesce(copies, 0) AS nb_old_docs,
       nom, email, date_inscription, pays
FROM clientele c FULL JOIN old ON old.id_client = c.id_client
WHERE action IS NOT NULL
