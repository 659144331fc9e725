SELECT channel_id, (pos // 50)::INT AS batch_no, count(*)::INT AS id_count,
       string_agg(video_id, ',' ORDER BY pos) AS video_ids
FROM (
    SELECT channel_id, video_id, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at, video_id) - 1 AS pos
    FROM {{latest_videos}}
    WHERE fetched_at < (SELECT max(fetched_at) FROM video_snapshots) - INTERVAL 168 HOURS
)
GROUP BY ALL
