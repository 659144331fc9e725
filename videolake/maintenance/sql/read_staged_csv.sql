SELECT file_id, fields[1] AS publish, fields[2] AS title, fields[3] AS language, fields[4] AS category,
       fields[5] AS "view", fields[6] AS "like", fields[7] AS comments
FROM {{csv_file_records}} JOIN {{staged_files}} USING (file_id)
WHERE accepted AND record_no > 0
