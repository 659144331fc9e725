SELECT response_id, item_no, missing_field, run_id, video_id
FROM (
    SELECT *, unnest([
        'snippet.publishedAt', 'snippet.title', 'snippet.categoryId', 'statistics.viewCount', 'statistics.likeCount'
    ]) AS missing_field
    FROM {{fetched_documents}}
    WHERE response_id IN (SELECT response_id FROM {{video_answers}})
)
WHERE json_extract_string(document, '$.' || missing_field) IS NULL
