SELECT channel_id, count(*) AS videos, sum(views)::BIGINT AS views, max(fetched_at) AS as_of
FROM (SELECT * FROM {{view_readings}} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY video_id))
GROUP BY channel_id
