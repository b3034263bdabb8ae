-- The age and the last write duration of each monitored table that was ever exported.
SELECT collection[6:] AS collection,
       date_diff('microsecond', write_end, TIMESTAMP '2025-03-15 12:00:00') / 1e6
           AS refresh_time_seconds,
       coalesce(duration_seconds, 0) AS write_duration_seconds
FROM {{latest_refresh}} latest
WHERE latest.collection IN ('gold_kpis', 'gold_fact_achats', 'gold_ca_par_pays',
                            'gold_dim_clients', 'gold_dim_produits', 'gold_agg_jour')
