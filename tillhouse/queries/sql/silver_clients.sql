SELECT customer AS id_client, nom, email, moment::DATE AS date_inscription, country AS pays, src_ord
FROM {{shared/screened_customers}}
WHERE src_ord = first_ord
