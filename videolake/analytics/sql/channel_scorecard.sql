SELECT channel_id, count(*) AS videos,
       coalesce(sum(v.views), 0)::BIGINT AS views,
       coalesce(sum(v.likes), 0)::BIGINT AS likes,
       coalesce(sum(v.comments), 0)::BIGINT AS comments,
       median(v.views::DOUBLE) AS median_views,
       first(video_id ORDER BY v.views DESC, video_id) FILTER (v.views IS NOT NULL) AS top_video_id,
       first(category_id ORDER BY in_category DESC, category_id) FILTER (category_id IS NOT NULL) AS main_category
FROM (SELECT *, count(*) OVER (PARTITION BY channel_id, category_id) AS in_category FROM {{latest_videos}}) v
GROUP BY channel_id
