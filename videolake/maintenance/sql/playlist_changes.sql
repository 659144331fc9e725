WITH scans AS (
    SELECT playlist_id, run_id, triggered_at, list_distinct(flatten(list(video_ids))) AS videos
    FROM {{walked_pages}} JOIN extract_runs USING (run_id)
    WHERE complete
    GROUP BY ALL
), compared AS (
    SELECT *, lag(run_id) OVER timeline AS previous_run_id, lag(videos) OVER timeline AS previous_videos
    FROM scans
    WINDOW timeline AS (PARTITION BY playlist_id ORDER BY triggered_at, run_id)
    QUALIFY previous_run_id IS NOT NULL
)
SELECT playlist_id, run_id, unnest([v FOR v IN videos IF NOT list_contains(previous_videos, v)]) AS video_id,
       previous_run_id, 'added' AS change
FROM compared
UNION ALL
SELECT playlist_id, run_id, unnest([v FOR v IN previous_videos IF NOT list_contains(videos, v)]),
       previous_run_id, 'removed'
FROM compared
