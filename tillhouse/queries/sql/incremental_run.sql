WITH merged AS {{silver_achats_merge}}, upserted AS {{dim_clients_upsert}}
SELECT facts.*,
       CASE WHEN origine = 'inserted' THEN 'inserted'
            WHEN upserted.action <> 'unchanged' THEN 'restated'
            ELSE 'unchanged' END AS action
FROM (WITH achats AS (FROM merged), clientele AS (FROM upserted) FROM {{fact_achats}}) AS facts
JOIN merged USING (id_achat)
LEFT JOIN upserted ON upserted.id_client = facts.id_client
