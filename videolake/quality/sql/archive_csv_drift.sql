-- Rows pair up one to one by joining the k-th copy on one side to the k-th on the other.
WITH archives AS (
    SELECT * FROM {{archive_files}}
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY uploaded_at DESC, file_id DESC) = 1
), csvs AS (
    SELECT * FROM {{staged_files}}
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY uploaded_at DESC, file_id DESC) = 1
), records AS (
    SELECT folder, 'json' AS side,
           [nullif(field, '') FOR field IN json_extract_string(document, [
               '$.snippet.publishedAt', '$.snippet.title', '$.snippet.defaultLanguage', '$.snippet.categoryId',
               '$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount'
           ])] AS fields
    FROM (SELECT folder, unnest(documents) AS document FROM archives)
    UNION ALL
    SELECT folder, 'csv', [publish, title, language, category, "view", "like", comments]
    FROM csvs JOIN {{read_staged_csv}} USING (file_id)
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY folder, side, fields[1:2]) AS video_copy,
           row_number() OVER (PARTITION BY folder, side, fields) AS row_copy
    FROM records
), video_pairs AS (
    SELECT folder FROM copies GROUP BY folder, fields[1:2], video_copy HAVING count(*) = 2
), row_pairs AS (
    SELECT folder FROM copies GROUP BY folder, fields, row_copy HAVING count(*) = 2
)
SELECT folder,
       len(documents) AS json_rows,
       if(accepted, (SELECT count(*) FROM records r WHERE r.folder = f.folder AND side = 'csv'), NULL) AS csv_rows,
       if(both_fit, (SELECT count(*) FROM video_pairs p WHERE p.folder = f.folder), NULL) AS same_videos,
       if(both_fit, (SELECT count(*) FROM row_pairs p WHERE p.folder = f.folder), NULL) AS same_rows
FROM (
    SELECT folder, documents, accepted, accepted AND documents IS NOT NULL AS both_fit
    FROM archives FULL JOIN csvs USING (folder)
) f
