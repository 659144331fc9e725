-- Each video's latest snapshot.
SELECT *
FROM {{flat_snapshots}}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
