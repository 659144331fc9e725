-- Each staged CSV file, and whether it is blank or rightly headed.
SELECT f.file_id, f.folder, f.uploaded_at,
       h.fields IS NULL
           OR h.fields IS NOT DISTINCT FROM ['publish', 'title', 'language', 'category', 'view', 'like', 'comments']
           AS accepted
FROM bucket_files f
LEFT JOIN {{csv_file_records}} h ON h.file_id = f.file_id AND h.record_no = 0
WHERE f.file_name = 'videos.csv'
