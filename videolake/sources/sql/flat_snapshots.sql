-- Each distinct snapshot as flat, typed columns.
SELECT snapshot_id, video_id, channel_id, fetched_at, landed_at,
       snippet IS NOT NULL AS has_snippet,
       CASE WHEN regexp_full_match(snippet.publishedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN try_cast(rtrim(snippet.publishedAt, 'Z') AS TIMESTAMP) END AS published_at,
       snippet.title,
       snippet.description,
       list_distinct([lower(trim(tag, ' ')) FOR tag IN snippet.tags IF trim(tag, ' ') <> '']) AS tags,
       snippet.categoryId AS category_id,
       snippet.defaultLanguage AS language,
       statistics.viewCount AS view_text,
       CASE WHEN statistics.viewCount SIMILAR TO '[0-9]+' THEN try_cast(statistics.viewCount AS BIGINT) END AS views,
       CASE WHEN statistics.likeCount SIMILAR TO '[0-9]+' THEN try_cast(statistics.likeCount AS BIGINT) END AS likes,
       CASE WHEN statistics.commentCount SIMILAR TO '[0-9]+'
            THEN try_cast(statistics.commentCount AS BIGINT) END AS comments
FROM video_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1
