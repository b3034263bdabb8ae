SELECT src_ord, id_client, nom, email, date_inscription, country AS pays, received_on
FROM {{shared/typed_customers}}
WHERE id_client NOT IN {{shared/missing_tokens}}
  AND name IS NOT NULL AND address IS NOT NULL AND day_text IS NOT NULL
