-- CSV cannot tell empty text from null.
SELECT * REPLACE (nullif(produit, '') AS produit) FROM {{parquet_scan}}
