-- The stored documents that are complete JSON objects, with the fields of the fact table.
SELECT storage_id, collection,
       CASE WHEN json_type(doc, 'id_achat') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'id_achat' AS BIGINT) END AS id_achat,
       CASE WHEN json_type(doc, 'id_client') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'id_client' AS BIGINT) END AS id_client,
       CASE WHEN regexp_full_match(doc ->> 'date_achat', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> 'date_achat' AS DATE) END AS date_achat,
       CASE WHEN json_type(doc, 'montant') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> 'montant' AS DOUBLE) END AS montant,
       doc ->> 'produit' AS produit,
       doc ->> 'nom' AS nom,
       doc ->> 'email' AS email,
       CASE WHEN regexp_full_match(doc ->> 'date_inscription', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> 'date_inscription' AS DATE) END AS date_inscription,
       doc ->> 'pays' AS pays,
       doc ->> 'annee_mois' AS annee_mois,
       doc ->> 'annee_semaine' AS annee_semaine,
       doc ->> 'date_inscription' AS signup_text
FROM (
    SELECT storage_id, collection, CASE WHEN json_valid(doc_json) THEN doc_json END AS doc
    FROM serving_docs
    -- DuckDB accepts a comma before the closing brace, but JSON does not.
    WHERE NOT regexp_matches(doc_json, ',\s*}\s*$')
)
WHERE json_type(doc) = 'OBJECT'
