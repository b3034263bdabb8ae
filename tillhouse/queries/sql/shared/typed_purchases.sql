-- Bronze purchases as delivered, and beside them each field as it is read.
SELECT *,
       CASE WHEN regexp_full_match(id_achat, ' *[+-]?[0-9]{1,18}(\.[0-9]{0,18})? *')
            THEN TRY_CAST(split_part(id_achat, '.', 1) AS BIGINT) END AS purchase,
       CASE WHEN regexp_full_match(id_client, ' *[+-]?[0-9]{1,18}(\.[0-9]{0,18})? *')
            THEN TRY_CAST(split_part(id_client, '.', 1) AS BIGINT) END AS customer,
       CASE WHEN regexp_full_match(montant, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(montant AS DOUBLE))
            THEN TRY_CAST(montant AS DOUBLE) END AS amount,
       CASE WHEN date_achat NOT IN {{shared/missing_tokens}} THEN date_achat END AS day_text,
       CASE WHEN regexp_full_match(date_achat, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?')
             AND date_achat NOT LIKE '0000%'
            THEN TRY_CAST(date_achat AS TIMESTAMP) END AS moment,
       CASE WHEN produit NOT IN {{shared/missing_tokens}} THEN produit END AS product
FROM achats_raw
