WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tagged
    FROM (SELECT video_id, channel_id, unnest(tags) AS tag FROM {{latest_videos}})
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, count(DISTINCT a.channel_id) AS channels,
       count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.tagged * b.tagged) AS lift
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tagged, b.tagged
HAVING count(*) >= 5
