WITH polls AS (
    SELECT video_id, fetched_at, views, min(fetched_at) OVER (PARTITION BY video_id) AS first_poll
    FROM {{flat_snapshots}}
    WHERE views IS NOT NULL
)
SELECT video_id, milestone, min(fetched_at) AS reached_at
FROM (SELECT *, power(10, unnest(range(3, 10)))::BIGINT AS milestone FROM polls)
WHERE views >= milestone
GROUP BY video_id, milestone, first_poll
HAVING min(fetched_at) > first_poll
