WITH records AS (
    SELECT * FROM {{csv_file_records}} JOIN bucket_files USING (file_id) WHERE file_name = 'categories.csv'
), edits AS (
    SELECT fields[1] AS id, last(fields[2] ORDER BY uploaded_at, file_id, record_no) AS new_title
    FROM records
    WHERE record_no > 0 AND fields[1] IS NOT NULL AND fields[2] IS NOT NULL
      AND file_id IN (SELECT file_id FROM records WHERE record_no = 0 AND fields = ['id', 'title'])
    GROUP BY ALL
)
SELECT id, coalesce(new_title, old_title) AS title,
       CASE WHEN old_title IS NULL THEN 'inserted' WHEN new_title <> old_title THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT id, min(title) AS old_title FROM video_categories GROUP BY id)
FULL JOIN edits USING (id)
