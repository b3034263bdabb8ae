SELECT * FROM clients_raw WHERE email LIKE '%@%'
