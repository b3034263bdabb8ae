SELECT 'gold_dim_clients' AS collection, count(*) AS record_count, 1::BIGINT AS nb_entries
FROM clientele
