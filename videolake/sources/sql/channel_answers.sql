-- The last successful call of each channel request.
SELECT *, json_extract_string(channel, '$.contentDetails.relatedPlaylists.uploads') AS playlist_id
FROM {{channel_calls}}
WHERE http_status = 200
QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, channel_id)
