WITH exports AS (
    SELECT collection, write_end, max(log_id) AS log_id FROM {{shared/log_entries}} GROUP BY ALL
)
SELECT read_id, r.collection, read_timestamp, log_id, write_end AS write_timestamp,
       date_diff('microsecond', write_end, read_timestamp) / 1e6 AS refresh_time_seconds
FROM (SELECT DISTINCT * FROM refresh_reads) r
ASOF LEFT JOIN exports e ON e.collection = r.collection AND read_timestamp >= write_end
