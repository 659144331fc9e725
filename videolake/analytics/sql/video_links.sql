-- The links from one known video's description to another.
WITH videos AS {{latest_videos}}
SELECT DISTINCT s.video_id AS source, t.video_id AS target, s.channel_id = t.channel_id AS same_channel
FROM (
    SELECT video_id, channel_id, unnest(string_split(description, 'https://video.example/watch/')[2:]) AS rest
    FROM videos
) s
JOIN videos t ON t.video_id = regexp_extract(s.rest, '^[A-Za-z0-9_-]+') AND t.video_id <> s.video_id
