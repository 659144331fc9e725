-- The staged videos, with what their text is read as.
WITH staged AS (SELECT * FROM staged_videos)
SELECT * FROM {{read_values}}
