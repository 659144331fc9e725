-- Each JSON archive, with its documents if it is a valid array.
SELECT file_id, folder, uploaded_at,
       CASE WHEN json_type(valid_content) = 'ARRAY' THEN json_extract(valid_content, '$[*]') END AS documents
FROM (
    SELECT *, CASE WHEN json_valid(content) THEN content END AS valid_content
    FROM bucket_files
    WHERE file_name = 'videos.json'
)
