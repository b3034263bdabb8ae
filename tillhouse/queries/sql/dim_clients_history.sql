WITH daily AS (
    SELECT customer AS id_client, nom, email, moment::DATE AS date_inscription, country AS pays,
           received_on
    FROM {{shared/screened_customers}}
    WHERE broken IS NULL
    QUALIFY src_ord = min(src_ord) OVER (PARTITION BY customer, received_on)
    UNION ALL
    SELECT id_client, nom, email, date_inscription, pays, NULL FROM clientele
), changes AS (
    SELECT * FROM daily
    QUALIFY [nom, email, date_inscription::VARCHAR, pays] IS DISTINCT FROM
            lag([nom, email, date_inscription::VARCHAR, pays])
                OVER (PARTITION BY id_client ORDER BY received_on NULLS FIRST)
)
SELECT * EXCLUDE (received_on),
       (row_number() OVER by_day)::INT AS version,
       received_on AS valid_from,
       lead(received_on) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY id_client ORDER BY received_on NULLS FIRST)
