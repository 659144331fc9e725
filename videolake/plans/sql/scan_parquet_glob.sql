SELECT * FROM warehouse_videos
