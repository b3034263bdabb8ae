SELECT line_id, file_name, dataset,
       CASE WHEN NOT malformed AND dataset = 'achats'
            THEN nullif(fields[list_position(header, 'id_achat')], '') END AS id_achat,
       CASE WHEN NOT malformed
            THEN nullif(fields[list_position(header, 'id_client')], '') END AS id_client,
       CASE WHEN NOT malformed AND dataset = 'achats'
            THEN nullif(fields[list_position(header, 'date_achat')], '') END AS date_achat,
       CASE WHEN NOT malformed AND dataset = 'achats'
            THEN nullif(fields[list_position(header, 'montant')], '') END AS montant,
       CASE WHEN NOT malformed AND dataset = 'achats'
            THEN nullif(fields[list_position(header, 'produit')], '') END AS produit,
       CASE WHEN NOT malformed AND dataset = 'clients'
            THEN nullif(fields[list_position(header, 'nom')], '') END AS nom,
       CASE WHEN NOT malformed AND dataset = 'clients'
            THEN nullif(fields[list_position(header, 'email')], '') END AS email,
       CASE WHEN NOT malformed AND dataset = 'clients'
            THEN nullif(fields[list_position(header, 'date_inscription')], '') END
           AS date_inscription,
       CASE WHEN NOT malformed AND dataset = 'clients'
            THEN nullif(fields[list_position(header, 'pays')], '') END AS pays,
       malformed
FROM {{shared/csv_lines}}
WHERE is_record
