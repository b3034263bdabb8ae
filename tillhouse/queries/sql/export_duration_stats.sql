SELECT collection, strftime(write_end, '%Y-%m') AS mois,
       count(*) AS nb_exports,
       avg(duration_seconds) AS avg_duration_seconds,
       max(duration_seconds) AS max_duration_seconds,
       sum(record_count) FILTER (timed) / sum(duration_seconds) FILTER (timed) AS records_per_second
FROM (
    SELECT *, record_count IS NOT NULL AND duration_seconds > 0 AS timed
    FROM {{shared/log_entries}}
    QUALIFY log_id = max(log_id) OVER (PARTITION BY collection, write_end)
)
GROUP BY collection, mois
