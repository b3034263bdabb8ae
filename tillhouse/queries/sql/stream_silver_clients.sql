SELECT * FROM {{silver_clients}}
