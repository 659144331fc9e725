WITH all_calls AS (
    SELECT 'channels' AS resource, response_id, run_id, [channel_id] AS request, fetched_at, http_status
    FROM channel_responses
    UNION
    SELECT 'pages', response_id, run_id, [playlist_id, page_token], fetched_at, http_status FROM playlist_pages
    UNION
    SELECT 'videos', response_id, run_id, [requested_ids], fetched_at, http_status FROM video_responses
), marked AS (
    SELECT *, http_status IS DISTINCT FROM 200 AS has_failed,
           row_number() OVER attempts > 1 AS is_retry,
           count(CASE WHEN http_status = 200 THEN 1 END)
               OVER (attempts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) = 0 AS is_unrecovered
    FROM all_calls
    WINDOW attempts AS (PARTITION BY resource, run_id, request ORDER BY response_id)
)
SELECT resource, fetched_at::DATE AS call_date, count(*) AS calls,
       count(*) FILTER (has_failed) AS failed,
       count(*) FILTER (is_retry) AS retries,
       count(*) FILTER (is_unrecovered) AS unrecovered,
       count(DISTINCT run_id) AS runs
FROM marked
GROUP BY ALL
