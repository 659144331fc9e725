SELECT * FROM {{typed_parquet_job}}
