WITH sides AS (
    SELECT *, true AS is_stored FROM warehouse_videos UNION ALL SELECT *, false FROM {{typed_parquet_job}}
), sizes AS (
    SELECT count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS typed_rows FROM sides
), audited AS (
    SELECT ['language', 'yt_category', 'publish_hour', 'view_count', 'like_count', 'comment_count'] AS names
), gaps AS (
    SELECT column_name,
           abs(count(*) FILTER (is_stored) / nullif(stored_rows, 0)
               - count(*) FILTER (NOT is_stored) / nullif(typed_rows, 0)) AS gap
    FROM sizes, (
        SELECT is_stored, unnest(names) AS column_name,
               unnest([language, yt_category, publish_hour::TEXT]
                      || [if(n < 0, 'negative', length(n::TEXT)::TEXT)
                          FOR n IN [view_count, like_count, comment_count]]) AS bin
        FROM sides, audited
    )
    GROUP BY column_name, bin, stored_rows, typed_rows
), report AS (
    SELECT column_name, sum(gap) / 2 AS distance, coalesce(distance <= 0.25, true) AS passed
    FROM (SELECT unnest(names) AS column_name FROM audited) LEFT JOIN gaps USING (column_name)
    GROUP BY column_name
)
SELECT report.*, stored_rows + if(bool_and(passed) OVER (), typed_rows, 0) AS table_rows FROM report, sizes
