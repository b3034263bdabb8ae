SELECT src_ord, id_client, nom, email, date_inscription, pays,
       coalesce(broken, 'duplicate') AS reason,
       CASE WHEN broken IS NULL THEN first_ord END AS kept_ord
FROM {{shared/screened_customers}}
WHERE src_ord IS DISTINCT FROM first_ord
