SELECT file_name, dataset,
       count(*) FILTER (NOT malformed) AS nb_rows,
       count(*) FILTER (malformed) AS nb_malformed
FROM {{bronze_ingest}}
GROUP BY file_name, dataset
