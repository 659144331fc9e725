WITH chosen AS (
    SELECT * FROM {{archive_files}}
    WHERE documents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY uploaded_at DESC, file_id DESC) = 1
), elements AS (
    SELECT *, json_extract_string(document, '$.snippet.publishedAt') AS publish,
           [CASE WHEN n SIMILAR TO '[0-9]+' THEN try_cast(n AS BIGINT) END FOR n IN json_extract_string(
               document, ['$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount']
           )] AS counts
    FROM (SELECT file_id, unnest(range(len(documents)))::INT AS item_no, unnest(documents) AS document FROM chosen)
)
SELECT file_id, item_no,
       json_extract_string(document, '$.id') AS video_id,
       json_extract_string(document, '$.snippet.channelId') AS channel_id,
       json_extract_string(document, '$.snippet.title') AS title,
       json_extract_string(document, '$.snippet.categoryId') AS category_id,
       CASE WHEN regexp_full_match(publish, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN try_cast(rtrim(publish, 'Z') AS TIMESTAMP) END AS published_at,
       counts[1] AS views, counts[2] AS likes, counts[3] AS comments
FROM elements
