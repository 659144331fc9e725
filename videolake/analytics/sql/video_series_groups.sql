WITH RECURSIVE edges AS (
    SELECT unnest([source, target]) AS a, unnest([target, source]) AS b FROM {{video_links}} WHERE same_channel
), reach AS (
    SELECT a AS video_id, a AS origin FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = video_id WHERE origin < b
)
SELECT video_id, channel_id, series_id, count(*) OVER series AS series_videos,
       coalesce(sum(views) OVER series, 0)::BIGINT AS series_views
FROM (SELECT video_id, min(origin) AS series_id FROM reach GROUP BY video_id)
JOIN {{latest_videos}} USING (video_id)
WINDOW series AS (PARTITION BY series_id)
