WITH readings AS {{view_readings}}, targets AS (
    SELECT video_id, channel_id, unnest([1, 7, 28]) AS age_days,
           date_trunc('second', published_at) + to_days(unnest([1, 7, 28])) AS target
    FROM (SELECT * FROM readings QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY video_id))
)
SELECT t.video_id, age_days, t.channel_id,
       a.views + coalesce(
           (b.views - a.views) * epoch(target - a.fetched_at) / nullif(epoch(b.fetched_at - a.fetched_at), 0), 0
       ) AS views
FROM targets t
ASOF JOIN readings a ON a.video_id = t.video_id AND t.target >= a.fetched_at
ASOF JOIN readings b ON b.video_id = t.video_id AND t.target <= b.fetched_at
