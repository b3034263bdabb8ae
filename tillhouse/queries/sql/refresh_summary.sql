SELECT count(*) AS nb_collections,
       avg(refresh_time_seconds) AS avg_refresh,
       min(refresh_time_seconds) AS min_refresh,
       max(refresh_time_seconds) AS max_refresh
FROM {{shared/monitored_ages}}
