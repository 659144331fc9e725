WITH rated AS (
    SELECT *, ln((like_count::DOUBLE + 1) / (view_count::DOUBLE + 1)) AS x
    FROM {{distinct_videos}}
    WHERE view_count >= 100 AND like_count >= 0
), centred AS (
    SELECT *, x - median(x) OVER category AS excess
    FROM rated
    WINDOW category AS (PARTITION BY yt_category)
    QUALIFY count(*) OVER category >= 20
)
SELECT title, publish_date, publish_hour, yt_category, view_count, like_count,
       0.6745 * excess / nullif(median(abs(excess)) OVER (PARTITION BY yt_category), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
