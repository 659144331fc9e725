SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT snippet.publishedAt AS publish, snippet.title, snippet.defaultLanguage AS language,
           snippet.categoryId AS category, statistics.viewCount AS "view", statistics.likeCount AS "like",
           statistics.commentCount AS comments
    FROM video_snapshots
) flat
WHERE flat.publish || flat.title || flat.category || flat."view" || flat."like" IS NOT NULL
