-- The age and size of each published table, without the measured counting time.
WITH tables AS (
    SELECT unnest(['fact_achats', 'kpis', 'dim_clients', 'dim_produits', 'dim_dates',
                   'agg_jour', 'agg_semaine', 'agg_mois', 'ca_par_pays']) AS name
), exports AS (
    SELECT *, TIMESTAMP '2025-03-15 12:00:00' AS read_at, coalesce(duration_seconds, 0) AS seconds
    FROM {{latest_refresh}}
)
SELECT name AS collection,
       'gold_' || name AS full_collection_name,
       write_end AS write_timestamp,
       read_at AS read_timestamp,
       date_diff('microsecond', write_end, read_at) / 1e6 AS refresh_time_seconds,
       seconds AS write_duration_seconds,
       (SELECT count(*) FROM serving_docs d WHERE d.collection = 'gold_' || name) AS record_count,
       CASE WHEN write_end IS NULL THEN 'No write metadata found' END AS error
FROM tables LEFT JOIN exports ON exports.collection = 'gold_' || name
