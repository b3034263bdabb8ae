SELECT * EXCLUDE (write_start)
FROM {{latest_refresh}} latest
JOIN (SELECT collection, count(*) AS nb_entries FROM {{shared/log_entries}} GROUP BY ALL) counts
USING (collection)
