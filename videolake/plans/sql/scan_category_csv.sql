SELECT nullif(c.id, '') AS id, nullif(c.title, '') AS title,
       (SELECT count(*) FROM staged_videos WHERE category = nullif(c.id, '')) AS videos
FROM video_categories c
