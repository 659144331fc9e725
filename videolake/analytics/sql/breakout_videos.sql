SELECT video_id, channel_id, views, median(views::DOUBLE) OVER earlier AS baseline_views,
       views / median(views::DOUBLE) OVER earlier AS multiple
FROM {{latest_videos}}
WHERE views IS NOT NULL AND published_at IS NOT NULL
WINDOW earlier AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND baseline_views > 0 AND views >= 5 * baseline_views
