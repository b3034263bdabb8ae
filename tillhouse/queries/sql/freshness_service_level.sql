SELECT collection, strftime(read_timestamp, '%Y-%m') AS mois,
       count(*) AS nb_reads,
       count(*) - count(log_id) AS nb_never_exported,
       avg(refresh_time_seconds) AS avg_refresh,
       max(refresh_time_seconds) AS max_refresh,
       100 * count(*) FILTER (refresh_time_seconds <= 86400) / count(*) AS fresh_pct
FROM {{refresh_time_per_read}}
WHERE collection IS NOT NULL
GROUP BY collection, mois
