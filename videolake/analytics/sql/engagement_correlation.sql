SELECT yt_category, metric, count(*) AS videos,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope
FROM (
    SELECT yt_category, metric, ln(1 + view_count::DOUBLE) AS x, ln(1 + n::DOUBLE) AS y
    FROM (
        SELECT *, unnest(['likes', 'comments']) AS metric, unnest([like_count, comment_count]) AS n
        FROM {{distinct_videos}}
    )
    WHERE view_count >= 0 AND n >= 0
)
GROUP BY yt_category, metric
HAVING count(*) >= 10
