WITH staged AS {{extract_and_stage}}
SELECT * FROM warehouse_videos
UNION ALL
SELECT * FROM {{typed_rows}}
