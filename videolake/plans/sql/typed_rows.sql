-- The rows of the enclosing query's table `staged`, as the warehouse's eight columns.
SELECT nullif(s.title, '') AS title, lang AS language, published_at::DATE AS publish_date,
       hour(published_at)::INT AS publish_hour, nullif(c.title, '') AS yt_category,
       view_count, like_count, comment_count
FROM {{read_values}} s
LEFT JOIN video_categories c ON c.id = nullif(s.category, '')
