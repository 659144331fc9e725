WITH active AS (
    SELECT yt_category, date_trunc('month', publish_date)::DATE AS month, count(*) AS n, sum(view_count) AS seen
    FROM {{distinct_videos}}
    WHERE publish_date IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT yt_category, min(month) AS first_month,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active
    GROUP BY yt_category
)
SELECT m.yt_category, month_start,
       coalesce(sum(n) FILTER (month = month_start), 0)::BIGINT AS videos,
       coalesce(sum(seen) FILTER (month = month_start), 0)::BIGINT AS views,
       sum(n)::BIGINT AS running_videos,
       coalesce(sum(seen) FILTER (month >= month_start - INTERVAL 2 MONTHS), 0)::BIGINT AS views_3_months,
       CASE WHEN month_start - INTERVAL 1 YEAR >= first_month
            THEN coalesce(sum(n) FILTER (month = month_start - INTERVAL 1 YEAR), 0)::BIGINT END AS videos_year_before
FROM months m
JOIN active a ON a.yt_category IS NOT DISTINCT FROM m.yt_category AND a.month <= m.month_start
GROUP BY m.yt_category, month_start, first_month
