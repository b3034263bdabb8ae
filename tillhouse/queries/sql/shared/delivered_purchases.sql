-- The silver purchases that the source files amount to.
WITH achats_raw AS (
    SELECT *, line_id AS src_ord FROM {{bronze_ingest}} WHERE dataset = 'achats' AND NOT malformed
)
SELECT * FROM {{silver_achats}}
