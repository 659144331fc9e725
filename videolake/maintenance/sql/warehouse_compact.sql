SELECT v.*, count(*) AS copies,
       count(DISTINCT (w.language, w.yt_category, w.view_count, w.like_count, w.comment_count)) AS versions
FROM {{distinct_videos}} v
JOIN warehouse_videos w
    ON w.title IS NOT DISTINCT FROM v.title
    AND w.publish_date IS NOT DISTINCT FROM v.publish_date
    AND w.publish_hour IS NOT DISTINCT FROM v.publish_hour
GROUP BY ALL
