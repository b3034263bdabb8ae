SELECT log_id, duration_seconds,
       date_diff('microsecond', write_start, write_end) / 1e6 AS elapsed_seconds
FROM {{shared/log_entries}}
