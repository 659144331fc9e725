-- Every document of every good detail call, with its staged columns.
SELECT response_id, item_no, run_id, fetched_at, document,
       json_extract_string(document, '$.id') AS video_id,
       json_extract_string(document, '$.snippet.publishedAt') AS publish,
       json_extract_string(document, '$.snippet.title') AS title,
       json_extract_string(document, '$.snippet.defaultLanguage') AS language,
       json_extract_string(document, '$.snippet.categoryId') AS category,
       json_extract_string(document, '$.statistics.viewCount') AS "view",
       json_extract_string(document, '$.statistics.likeCount') AS "like",
       json_extract_string(document, '$.statistics.commentCount') AS comments
FROM (
    SELECT response_id, run_id, fetched_at, unnest(documents) AS document, unnest(range(len(documents)))::INT AS item_no
    FROM {{video_calls}}
)
