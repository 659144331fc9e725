WITH files AS (
    SELECT channel_id, file_name, run_id
    FROM extract_runs LEFT JOIN {{extract_failures}} USING (run_id), unnest(['videos.json', 'videos.csv']) t(file_name)
    WHERE status IS NULL OR (status = 'invalid' AND file_name = 'videos.json')
    QUALIFY row_number() OVER (PARTITION BY channel_id, file_name ORDER BY triggered_at DESC, run_id DESC) = 1
), records AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY batch_no, item_no) - 1)::INT AS pos
    FROM {{archived_run_documents}}
)
SELECT channel_id, file_name, pos, CASE WHEN file_name = 'videos.json' THEN video_id END AS video_id,
       nullif(COLUMNS(['publish', 'title', 'language', 'category', 'view', 'like', 'comments']), '')
FROM files LEFT JOIN records USING (run_id)
