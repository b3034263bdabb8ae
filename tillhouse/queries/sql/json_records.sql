SELECT * FROM {{parquet_scan}}
