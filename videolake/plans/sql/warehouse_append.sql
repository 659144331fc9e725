SELECT * FROM warehouse_videos
UNION ALL
SELECT * FROM {{typed_parquet_job}}
