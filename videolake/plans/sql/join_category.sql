SELECT s.*, nullif(c.title, '') AS yt_category
FROM staged_videos s
LEFT JOIN video_categories c ON c.id = nullif(s.category, '')
