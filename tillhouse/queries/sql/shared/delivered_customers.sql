-- The silver customers that the source files amount to.
WITH clients_raw AS (
    SELECT *, line_id AS src_ord FROM {{bronze_ingest}} WHERE dataset = 'clients' AND NOT malformed
)
SELECT * FROM {{silver_clients}}
