SELECT DISTINCT read_id, log_id, collection,
       date_diff('microsecond', read_timestamp, write_end) / 1e6 AS seconds_left
FROM refresh_reads JOIN {{shared/log_entries}} USING (collection)
WHERE write_start <= read_timestamp AND read_timestamp < write_end
