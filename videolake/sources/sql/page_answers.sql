-- The last successful call of each page request.
SELECT *
FROM {{page_calls}}
WHERE http_status = 200
QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, playlist_id, page_token)
