WITH staged AS (SELECT * FROM staged_videos)
SELECT * FROM {{typed_rows}}
