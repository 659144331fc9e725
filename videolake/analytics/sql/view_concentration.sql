WITH videos AS (
    SELECT channel_id, views, sum(views) OVER (PARTITION BY channel_id) AS total,
           sum(views) OVER (PARTITION BY channel_id ORDER BY views DESC, video_id) - views AS ahead
    FROM {{latest_videos}}
    WHERE views IS NOT NULL
), differences AS (
    SELECT channel_id, sum(abs(a.views - b.views)) / 2 AS difference
    FROM videos a JOIN videos b USING (channel_id)
    GROUP BY channel_id
)
SELECT channel_id, count(*) AS videos, max(views) / total AS top_share,
       count(*) FILTER (5 * ahead < 4 * total) AS videos_for_80_percent, difference / (count(*) * total) AS gini
FROM videos JOIN differences USING (channel_id)
WHERE total > 0
GROUP BY channel_id, total, difference
