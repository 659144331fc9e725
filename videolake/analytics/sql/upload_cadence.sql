WITH uploads AS (
    SELECT channel_id, date_trunc('week', published_at)::DATE AS week,
           epoch(date_trunc('second', published_at))::BIGINT AS at_second
    FROM {{latest_videos}}
    WHERE published_at IS NOT NULL
), gaps AS (
    SELECT channel_id, count(*) AS videos, median(gap::DOUBLE) AS median_gap_seconds, max(gap) AS longest_gap_seconds
    FROM (SELECT *, at_second - lag(at_second) OVER (PARTITION BY channel_id ORDER BY at_second) AS gap FROM uploads)
    GROUP BY channel_id
), streaks AS (
    SELECT channel_id, count(DISTINCT week) AS weeks
    FROM (SELECT *, week - 7 * (dense_rank() OVER (PARTITION BY channel_id ORDER BY week))::INT AS streak FROM uploads)
    GROUP BY channel_id, streak
)
SELECT gaps.*, sum(weeks)::INT AS active_weeks, max(weeks)::INT AS longest_streak_weeks
FROM gaps JOIN streaks USING (channel_id)
GROUP BY ALL
