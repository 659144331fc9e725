SELECT date_trunc('hour', fetched_at) AS hour_start,
       count(*) FILTER (landed_at <= fetched_at + INTERVAL 24 HOURS) AS on_time,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 24 HOURS) AS late,
       floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM {{flat_snapshots}}
GROUP BY ALL
