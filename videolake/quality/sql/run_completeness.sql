WITH listed AS (
    SELECT run_id, unnest(video_ids) AS video_id FROM {{page_answers}}
), returned AS (
    SELECT DISTINCT run_id, video_id
    FROM {{fetched_documents}}
    WHERE response_id IN (SELECT response_id FROM {{video_answers}})
), unanswered AS (
    SELECT * FROM listed EXCEPT SELECT * FROM returned
), channels AS (
    SELECT run_id, channel_id, json_extract_string(channel, '$.statistics.videoCount') AS video_count
    FROM {{channel_answers}}
)
SELECT run_id, channel_id,
       CASE WHEN video_count SIMILAR TO '[0-9]+' THEN try_cast(video_count AS BIGINT) END AS declared,
       (SELECT count(video_id) FROM listed x WHERE x.run_id = r.run_id) AS listed,
       (SELECT count(DISTINCT video_id) FROM listed x WHERE x.run_id = r.run_id) AS distinct_listed,
       (SELECT count(video_id) FROM returned x WHERE x.run_id = r.run_id) AS returned,
       (SELECT count(video_id) FROM unanswered x WHERE x.run_id = r.run_id) AS unanswered
FROM extract_runs r LEFT JOIN channels USING (run_id, channel_id)
