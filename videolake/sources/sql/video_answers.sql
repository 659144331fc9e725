-- The last successful call of each detail request.
SELECT *
FROM {{video_calls}}
WHERE http_status = 200
QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, requested_ids)
