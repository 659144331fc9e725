WITH counted AS (
    SELECT *, json_extract_string(channel, '$.statistics.subscriberCount') AS text,
           CASE WHEN text SIMILAR TO '[0-9]+' THEN try_cast(text AS BIGINT) END AS subscribers
    FROM {{channel_calls}}
), readings AS (
    SELECT * FROM counted
    WHERE subscribers IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY channel_id, fetched_at)
)
SELECT snapshot_id, video_id, views, subscribers, r.fetched_at AS subscribers_at,
       views / nullif(subscribers, 0) AS views_per_subscriber
FROM {{flat_snapshots}} s
ASOF LEFT JOIN readings r ON r.channel_id = s.channel_id AND s.fetched_at >= r.fetched_at
