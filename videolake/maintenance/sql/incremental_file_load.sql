SELECT folder, records.*
FROM (
    SELECT * FROM {{staged_files}}
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY uploaded_at DESC, file_id DESC) = 1
)
JOIN {{read_staged_csv}} records USING (file_id)
