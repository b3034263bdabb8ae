SELECT id_client, nom, email, date_inscription, pays FROM clientele
