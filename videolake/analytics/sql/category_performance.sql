SELECT yt_category, count(*) AS videos,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(comment_count), 0)::BIGINT AS comments,
       median(view_count::DOUBLE) AS median_views,
       sum(like_count) FILTER (view_count IS NOT NULL)
           / nullif(sum(view_count) FILTER (like_count IS NOT NULL), 0) AS likes_per_view
FROM {{distinct_videos}}
GROUP BY yt_category
