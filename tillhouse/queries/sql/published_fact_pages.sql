SELECT earlier // 1000 + 1 AS page, (earlier % 1000 + 1)::INT AS position,
       * EXCLUDE (storage_id, collection, signup_text, earlier),
       count(*) OVER (PARTITION BY earlier // 1000) AS nb_rows
FROM (
    SELECT *, row_number() OVER (ORDER BY id_achat NULLS LAST, storage_id) - 1 AS earlier
    FROM {{shared/parsed_documents}}
    WHERE collection = 'gold_fact_achats'
)
