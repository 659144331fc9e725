-- Each distinct page call, with its video ids if it succeeded and its body is valid.
SELECT *,
       json_extract_string(reply, '$.nextPageToken') AS next_token,
       CASE WHEN json_type(reply, '$.items') = 'ARRAY' THEN
           [json_extract_string(item, '$.contentDetails.videoId') FOR item IN json_extract(reply, '$.items[*]')]
       END AS video_ids
FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS reply FROM playlist_pages)
