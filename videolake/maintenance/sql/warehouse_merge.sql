WITH incoming AS (
    SELECT *
    FROM {{typed_parquet_job}}
    QUALIFY row_number() OVER (
        PARTITION BY title, publish_date, publish_hour
        ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
                 yt_category DESC NULLS LAST, language DESC NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER video > 1 THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, true AS is_new FROM incoming UNION ALL SELECT *, false FROM warehouse_videos)
WINDOW video AS (PARTITION BY title, publish_date, publish_hour)
QUALIFY is_new OR NOT bool_or(is_new) OVER video
