SELECT * FROM {{normalize_types}} WHERE date_achat >= TIMESTAMP '2015-03-18 12:00:00'
