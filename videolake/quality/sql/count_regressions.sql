WITH polls AS (
    SELECT snapshot_id, video_id, fetched_at, views, likes, comments
    FROM {{flat_snapshots}}
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY video_id, fetched_at)
)
SELECT snapshot_id, metric, video_id, fetched_at, current_count,
       lag(fetched_at) OVER timeline AS previous_at, lag(current_count) OVER timeline AS previous_count
FROM (UNPIVOT polls ON views, likes, comments INTO NAME metric VALUE current_count)
WINDOW timeline AS (PARTITION BY video_id, metric ORDER BY fetched_at)
QUALIFY current_count < previous_count
