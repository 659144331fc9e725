-- Each warehouse video's freshest row.
SELECT *
FROM warehouse_videos
QUALIFY row_number() OVER (
    PARTITION BY title, publish_date, publish_hour
    ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
             yt_category DESC NULLS LAST, language DESC NULLS LAST
) = 1
