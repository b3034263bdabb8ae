-- The outcome of publishing all gold tables, without the measured durations.
SELECT table_name,
       'gold_' || table_name AS collection,
       'ok' AS status,
       nb_rows AS record_count,
       1 + (SELECT count(*) FROM refresh_log l WHERE l.collection = 'gold_' || table_name)
           AS nb_log_entries
FROM {{gold_layer}}
