SELECT *, 1 AS data_files FROM warehouse_videos
