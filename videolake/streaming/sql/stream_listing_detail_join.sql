SELECT l.response_id, l.video_id, l.run_id, l.listed_at, min(d.fetched_at) AS answered_at
FROM (
    SELECT response_id, run_id, fetched_at AS listed_at, unnest(list_distinct(video_ids)) AS video_id
    FROM {{page_calls}}
) l
LEFT JOIN {{fetched_documents}} d
    ON d.run_id = l.run_id AND d.video_id = l.video_id
    AND d.fetched_at BETWEEN l.listed_at AND l.listed_at + INTERVAL 10 MINUTES
GROUP BY ALL
