SELECT * FROM {{normalize_types}} WHERE montant >= 0
