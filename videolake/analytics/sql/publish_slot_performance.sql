SELECT *, (rank() OVER (ORDER BY median_views DESC))::INT AS slot_rank
FROM (
    SELECT isodow(publish_date)::INT AS weekday, publish_hour, count(*) AS videos,
           avg(view_count) AS mean_views, median(view_count::DOUBLE) AS median_views
    FROM {{distinct_videos}}
    WHERE publish_date IS NOT NULL AND publish_hour IS NOT NULL AND view_count IS NOT NULL
    GROUP BY ALL
)
