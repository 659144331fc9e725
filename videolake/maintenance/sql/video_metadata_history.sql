-- Within a period, a poll's number among all polls and among those with the same values rise in step.
WITH polls AS (
    SELECT *
    FROM {{flat_snapshots}}
    WHERE has_snippet
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY video_id, fetched_at)
), periods AS (
    SELECT video_id, title, category_id, language, min(fetched_at) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at)
                  - row_number() OVER (PARTITION BY video_id, title, category_id, language ORDER BY fetched_at)
                  AS island
        FROM polls
    )
    GROUP BY video_id, title, category_id, language, island
)
SELECT video_id, (row_number() OVER timeline)::INT AS version_no, title, category_id, language,
       valid_from, lead(valid_from) OVER timeline AS valid_to, snapshots
FROM periods
WINDOW timeline AS (PARTITION BY video_id ORDER BY valid_from)
