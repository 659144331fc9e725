SELECT snapshot_id, video_id, channel_id, fetched_at, title, if(language = 'en', 'EN', 'None') AS language,
       published_at::DATE AS publish_date, hour(published_at)::INT AS publish_hour,
       (SELECT min(c.title) FROM video_categories c WHERE c.id = category_id) AS yt_category,
       views AS view_count, likes AS like_count, comments AS comment_count
FROM {{flat_snapshots}}
