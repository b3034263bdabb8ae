SELECT * FROM {{normalize_types}} WHERE date_achat <= TIMESTAMP '2025-03-15 12:00:00'
