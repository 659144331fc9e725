WITH steps AS (
    SELECT video_id, fetched_at, title, lag(title) OVER timeline AS title_before,
           CASE WHEN title = lag(title) OVER timeline
                THEN (views - lag(views) OVER timeline) / (epoch(fetched_at - lag(fetched_at) OVER timeline) / 86400)
           END AS rate
    FROM {{view_readings}}
    WHERE title IS NOT NULL
    WINDOW timeline AS (PARTITION BY video_id ORDER BY fetched_at)
)
SELECT video_id, fetched_at AS changed_at, title_before AS old_title, title AS new_title,
       lag(rate) OVER polls AS rate_before, lead(rate) OVER polls AS rate_after
FROM steps
WINDOW polls AS (PARTITION BY video_id ORDER BY fetched_at)
QUALIFY title <> title_before
