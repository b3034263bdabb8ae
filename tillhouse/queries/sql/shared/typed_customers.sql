-- Bronze customers as delivered, and beside them each field as it is read.
SELECT *,
       CASE WHEN regexp_full_match(id_client, ' *[+-]?[0-9]{1,18}(\.[0-9]{0,18})? *')
            THEN TRY_CAST(split_part(id_client, '.', 1) AS BIGINT) END AS customer,
       CASE WHEN nom NOT IN {{shared/missing_tokens}} THEN nom END AS name,
       CASE WHEN email NOT IN {{shared/missing_tokens}} THEN email END AS address,
       CASE WHEN date_inscription NOT IN {{shared/missing_tokens}}
            THEN date_inscription END AS day_text,
       CASE WHEN regexp_full_match(date_inscription,
                                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?')
             AND date_inscription NOT LIKE '0000%'
            THEN TRY_CAST(date_inscription AS TIMESTAMP) END AS moment,
       CASE WHEN pays NOT IN {{shared/missing_tokens}} THEN pays END AS country
FROM clients_raw
