SELECT id_client, nom, email, date_inscription, pays
FROM {{shared/parsed_documents}}
WHERE collection = 'gold_dim_clients'
