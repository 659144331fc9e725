WITH documents AS (
    SELECT *, row_number() OVER (ORDER BY response_id, item_no) AS snapshot_id,
           json_extract_string(document, '$.snippet.channelId') AS channel_id,
           [CASE WHEN n SIMILAR TO '[0-9]+' THEN try_cast(n AS BIGINT) END
            FOR n IN ["view", "like", comments]] AS counts
    FROM {{fetched_documents}}
)
SELECT snapshot_id, video_id, channel_id, fetched_at,
       CASE WHEN regexp_full_match(publish, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN try_cast(rtrim(publish, 'Z') AS TIMESTAMP) END AS published_at,
       title, json_extract_string(document, '$.snippet.description') AS description,
       CASE WHEN json_type(document, '$.snippet.tags') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(document, '$.snippet.tags[*]'), ','), '') END AS tags,
       category AS category_id, language, counts[1] AS views, counts[2] AS likes, counts[3] AS comments
FROM documents
WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
