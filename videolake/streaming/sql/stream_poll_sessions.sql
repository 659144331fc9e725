WITH instants AS (
    SELECT channel_id, fetched_at, count(*) AS polls,
           coalesce(fetched_at - lag(fetched_at) OVER (PARTITION BY channel_id ORDER BY fetched_at)
                    > INTERVAL 30 MINUTES, true) AS starts
    FROM {{flat_snapshots}}
    GROUP BY channel_id, fetched_at
)
SELECT channel_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, sum(polls)::BIGINT AS snapshots
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY channel_id ORDER BY fetched_at) AS sweep FROM instants)
GROUP BY channel_id, sweep
