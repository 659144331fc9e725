WITH scans AS (
    SELECT channel_id, run_id, playlist_id, triggered_at, flatten(list(video_ids)) AS videos
    FROM {{walked_pages}} JOIN extract_runs USING (run_id)
    WHERE complete
    GROUP BY channel_id, run_id, playlist_id, triggered_at
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY triggered_at DESC, run_id DESC, playlist_id DESC) = 1
)
SELECT video_id, channel_id,
       CASE WHEN triggered_at > fetched_at AND NOT list_contains(videos, video_id) THEN run_id END AS removed_by,
       rows_before, if(removed_by IS NULL, rows_before, 0) AS rows_after
FROM {{latest_videos}}
JOIN (SELECT video_id, count(*) AS rows_before FROM video_snapshots GROUP BY video_id) USING (video_id)
LEFT JOIN scans USING (channel_id)
