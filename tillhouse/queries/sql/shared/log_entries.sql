-- The log entries that have a readable end, with typed times.
SELECT * EXCLUDE (pattern) FROM (
    SELECT log_id, collection, duration_seconds, record_count,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS pattern,
           CASE WHEN regexp_full_match(write_start, pattern) AND write_start NOT LIKE '0000%'
                THEN TRY_CAST(write_start AS TIMESTAMP) END AS write_start,
           CASE WHEN regexp_full_match(write_end, pattern) AND write_end NOT LIKE '0000%'
                THEN TRY_CAST(write_end AS TIMESTAMP) END AS write_end
    FROM refresh_log
) WHERE write_end IS NOT NULL
