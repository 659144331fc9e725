WITH latest AS (
    SELECT run_id, channel_id FROM extract_runs
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY triggered_at DESC, run_id DESC) = 1
), staged AS {{extract_and_stage}}
SELECT l.channel_id, coalesce(f.status, if(s.run_id IS NULL, 'empty', 'loaded')) AS status,
       s.title, lang AS language, published_at::DATE AS publish_date, hour(published_at)::INT AS publish_hour,
       nullif(c.title, '') AS yt_category, view_count, like_count, comment_count
FROM latest l
LEFT JOIN {{extract_failures}} f ON f.run_id = l.run_id
LEFT JOIN {{read_values}} s ON s.run_id = l.run_id
LEFT JOIN video_categories c ON c.id = s.category
