SELECT collection, log_id, write_start, write_end, duration_seconds, record_count
FROM {{shared/log_entries}}
QUALIFY row_number() OVER (PARTITION BY collection ORDER BY write_end DESC, log_id DESC) = 1
