WITH checked AS (
    SELECT publish, title, language, category, "view", "like", comments,
           concat_ws(',',
               CASE WHEN published_at IS NULL THEN 'publish' END,
               CASE WHEN NOT EXISTS (FROM video_categories WHERE id = nullif(category, '')) THEN 'category' END,
               CASE WHEN view_count IS NULL THEN 'view' END,
               CASE WHEN like_count IS NULL THEN 'like' END,
               CASE WHEN comment_count IS NULL AND comments <> '' THEN 'comments' END
           ) AS reasons
    FROM {{staged_values}}
)
SELECT * FROM checked WHERE reasons <> ''
