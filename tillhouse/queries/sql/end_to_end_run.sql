WITH achats AS MATERIALIZED {{shared/delivered_purchases}},
clientele AS MATERIALIZED {{shared/delivered_customers}}
SELECT 'gold_' || table_name AS collection, nb_rows AS record_count, ca_total,
       1::BIGINT AS nb_log_entries
FROM {{gold_layer}}
