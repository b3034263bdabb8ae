WITH files AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '(clients|achats)\.csv$', 1) AS dataset,
           CASE dataset
                WHEN 'clients' THEN ['id_client', 'nom', 'email', 'date_inscription', 'pays']
                ELSE ['id_achat', 'id_client', 'date_achat', 'montant', 'produit'] END AS expected
    FROM source_lines
    WHERE dataset <> ''
), contents AS (
    SELECT file_name, any_value(header) AS header,
           count(*) FILTER (is_record) AS records,
           count(*) FILTER (is_record AND malformed) AS malformed
    FROM {{shared/csv_lines}}
    GROUP BY file_name
), compared AS (
    SELECT *,
           [name FOR name IN expected IF NOT list_contains(coalesce(header, []), name)] AS absent,
           [name FOR name IN coalesce(header, []) IF NOT list_contains(expected, name)] AS extra
    FROM files LEFT JOIN contents USING (file_name)
)
SELECT file_name, dataset,
       coalesce(records, 0) AS nb_records,
       coalesce(malformed, 0) AS nb_malformed,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       list_has_all(['pays', 'produit'], absent) AS usable
FROM compared
