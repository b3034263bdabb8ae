SELECT * EXCLUDE (storage_id, collection, signup_text)
FROM {{shared/parsed_documents}}
WHERE collection = 'gold_fact_achats'
