SELECT title, publish_date, publish_hour, yt_category, view_count,
       rank() OVER (ORDER BY view_count DESC) AS overall_rank,
       cume_dist() OVER (PARTITION BY yt_category ORDER BY view_count) AS category_percentile
FROM {{distinct_videos}}
WHERE view_count IS NOT NULL
