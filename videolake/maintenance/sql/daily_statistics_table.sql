SELECT video_id, fetched_at::DATE AS fetch_date, snapshot_id, channel_id, views, likes, comments
FROM {{flat_snapshots}}
QUALIFY row_number() OVER (PARTITION BY video_id, fetch_date ORDER BY fetched_at DESC, snapshot_id DESC) = 1
