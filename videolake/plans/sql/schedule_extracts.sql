WITH waiting AS (
    SELECT channel_id,
           max(triggered_at) FILTER (run_id NOT IN (SELECT run_id FROM {{extract_resume_plan}})) AS last_fetched
    FROM extract_runs
    GROUP BY channel_id
), declared AS (
    SELECT channel_id, first(try_cast(stated AS BIGINT) ORDER BY fetched_at DESC, response_id DESC) AS videos
    FROM (SELECT *, json_extract_string(channel, '$.statistics.videoCount') AS stated FROM {{channel_calls}})
    WHERE stated SIMILAR TO '[0-9]+' AND try_cast(stated AS INT) IS NOT NULL
    GROUP BY channel_id
), sized AS (
    SELECT *, (coalesce(videos, 0) + 49) // 50 AS batches, 1 + greatest(batches, 1) + batches AS calls
    FROM waiting LEFT JOIN declared USING (channel_id)
)
SELECT channel_id, last_fetched, videos, calls,
       (sum(calls) OVER (ORDER BY last_fetched NULLS FIRST, channel_id) - calls)::BIGINT AS calls_before,
       calls_before // 100 AS first_day, (calls_before + calls - 1) // 100 AS last_day
FROM sized
