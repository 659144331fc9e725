WITH weeks AS (
    SELECT video_id, date_trunc('week', fetched_at)::DATE AS week_start,
           first(views ORDER BY fetched_at) AS opening, last(views ORDER BY fetched_at) AS closing,
           last(category_id ORDER BY fetched_at) AS category_id
    FROM {{view_readings}}
    GROUP BY ALL
), gains AS (
    SELECT *, closing - coalesce(lag(closing) OVER (PARTITION BY video_id ORDER BY week_start), opening) AS view_gain
    FROM weeks
), charts AS (
    SELECT week_start, category_id,
           (row_number() OVER (PARTITION BY week_start, category_id ORDER BY view_gain DESC, video_id))::INT AS place,
           video_id, view_gain
    FROM gains
    WHERE view_gain > 0
    QUALIFY place <= 10
)
SELECT c.*, p.place AS previous_place
FROM charts c
LEFT JOIN charts p
    ON p.video_id = c.video_id AND p.week_start = c.week_start - 7 AND p.category_id IS NOT DISTINCT FROM c.category_id
