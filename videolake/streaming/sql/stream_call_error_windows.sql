WITH all_calls AS (
    SELECT 'channels' AS resource, response_id, fetched_at, http_status FROM channel_responses
    UNION SELECT 'pages', response_id, fetched_at, http_status FROM playlist_pages
    UNION SELECT 'videos', response_id, fetched_at, http_status FROM video_responses
)
SELECT window_start, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status IN (403, 429)) AS refused,
       failed >= 2 AND failed * 5 >= calls AS alert
FROM (
    SELECT http_status,
           time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM all_calls
)
GROUP BY window_start
