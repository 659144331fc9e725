-- The snapshots with a readable view count, one per video and time.
SELECT *
FROM {{flat_snapshots}}
WHERE views IS NOT NULL
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY video_id, fetched_at)
