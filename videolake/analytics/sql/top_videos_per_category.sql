SELECT yt_category, year(publish_date)::INT AS publish_year,
       (row_number() OVER (
           PARTITION BY yt_category, year(publish_date)
           ORDER BY view_count DESC, title NULLS LAST, publish_date, publish_hour NULLS LAST
       ))::INT AS place,
       title, publish_date, view_count, like_count
FROM {{distinct_videos}}
WHERE publish_date IS NOT NULL AND view_count IS NOT NULL
QUALIFY place <= 10
