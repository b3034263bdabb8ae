WITH names AS (
    SELECT collection FROM serving_docs
    UNION SELECT collection FROM refresh_log
    UNION SELECT collection FROM refresh_reads
), stored AS (
    SELECT collection, count(*) AS documents FROM serving_docs GROUP BY collection
), whole AS (
    SELECT collection, count(*) AS objects FROM {{shared/parsed_documents}} GROUP BY collection
)
SELECT collection,
       coalesce(documents, 0) AS record_count,
       coalesce(documents, 0) - coalesce(objects, 0) AS nb_broken,
       write_end AS write_timestamp,
       date_diff('microsecond', write_end, TIMESTAMP '2025-03-15 12:00:00') / 1e6
           AS refresh_time_seconds,
       CASE WHEN write_end IS NOT NULL THEN coalesce(duration_seconds, 0) END
           AS write_duration_seconds,
       latest.record_count AS logged_count,
       coalesce(documents, 0) - latest.record_count AS count_gap,
       CASE WHEN write_end IS NULL THEN 'No write metadata found' END AS error
FROM names
LEFT JOIN stored USING (collection)
LEFT JOIN whole USING (collection)
LEFT JOIN {{latest_refresh}} AS latest USING (collection)
WHERE collection IS NOT NULL
