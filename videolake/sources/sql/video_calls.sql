-- Each distinct detail call, with its documents if it succeeded and its body is valid.
SELECT *, CASE WHEN json_type(reply, '$.items') = 'ARRAY' THEN json_extract(reply, '$.items[*]') END AS documents
FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS reply FROM video_responses)
