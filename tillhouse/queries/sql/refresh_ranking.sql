SELECT *, row_number() OVER (ORDER BY refresh_time_seconds, collection) AS rang
FROM {{shared/monitored_ages}}
