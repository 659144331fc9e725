SELECT grouping(publish_year, yt_category, language)::INT AS total_level, publish_year, yt_category, language,
       count(*) AS row_count, count(*) - count(view_count) AS rows_without_views,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(comment_count), 0)::BIGINT AS comments
FROM (SELECT *, year(publish_date)::INT AS publish_year FROM warehouse_videos)
GROUP BY CUBE (publish_year, yt_category, language)
HAVING count(*) > 0
