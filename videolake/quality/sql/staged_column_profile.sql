WITH names AS (
    SELECT unnest(['publish', 'title', 'language', 'category', 'view', 'like', 'comments']) AS column_name
), known AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT staged_videos ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name,
       (SELECT count(*) FROM staged_videos) AS row_count,
       ((SELECT count(*) FROM staged_videos) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN known USING (column_name)
GROUP BY column_name
