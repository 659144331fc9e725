WITH gains AS (
    SELECT *, views - lag(views) OVER (PARTITION BY video_id ORDER BY fetched_at) AS gain FROM {{view_readings}}
), days AS (
    SELECT channel_id, fetched_at::DATE AS fetch_date, count(DISTINCT video_id) AS videos,
           sum(gain)::BIGINT AS view_gain
    FROM gains
    WHERE gain IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, sum(e.view_gain)::BIGINT AS view_gain_7_days
FROM days d
JOIN days e ON e.channel_id = d.channel_id AND e.fetch_date BETWEEN d.fetch_date - 6 AND d.fetch_date
GROUP BY ALL
