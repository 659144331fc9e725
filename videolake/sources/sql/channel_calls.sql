-- Each distinct channel call, with its first item if it succeeded and its body is valid.
SELECT *, CASE WHEN json_type(reply, '$.items') = 'ARRAY' THEN json_extract(reply, '$.items[0]') END AS channel
FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS reply FROM channel_responses)
