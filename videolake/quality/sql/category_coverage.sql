WITH counts AS (
    SELECT category_id,
           (SELECT count(*) FROM staged_videos WHERE category IS NOT DISTINCT FROM category_id) AS staged_rows,
           (SELECT count(*) FROM video_categories WHERE id = category_id) AS listed_rows
    FROM (SELECT category AS category_id FROM staged_videos UNION SELECT id FROM video_categories)
)
SELECT *,
       CASE WHEN listed_rows = 0 THEN 'unknown' WHEN staged_rows = 0 THEN 'unused'
            WHEN listed_rows > 1 THEN 'repeated' ELSE 'ok' END AS status,
       staged_rows * greatest(listed_rows, 1) AS result_rows
FROM counts
