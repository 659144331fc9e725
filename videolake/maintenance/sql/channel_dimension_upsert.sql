WITH usable AS (
    SELECT channel_id, fetched_at, response_id,
           json_extract_string(channel, '$.contentDetails.relatedPlaylists.uploads') AS uploads_playlist_id,
           json_extract_string(channel, '$.snippet.title') AS title,
           json_extract_string(channel, '$.snippet.country') AS country,
           [CASE WHEN n SIMILAR TO '[0-9]+' THEN try_cast(n AS BIGINT) END FOR n IN json_extract_string(
               channel, ['$.statistics.subscriberCount', '$.statistics.videoCount', '$.statistics.viewCount']
           )] AS counts
    FROM {{channel_calls}}
    WHERE uploads_playlist_id IS NOT NULL
)
SELECT channel_id, fetched_at, uploads_playlist_id, title, country,
       counts[1] AS subscribers, counts[2] AS videos, counts[3] AS views
FROM usable
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
