SELECT video_id, snapshot_id, channel_id, fetched_at, first_seen, title, category_id, views, likes, comments
FROM {{latest_videos}}
JOIN (SELECT video_id, min(fetched_at) AS first_seen FROM video_snapshots GROUP BY video_id) USING (video_id)
