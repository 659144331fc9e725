-- The non-blank records of the bucket's CSV files, numbered from 0 for the header. A file is cut at every
-- line end and comma, and pieces are glued together again wherever an odd number of quotes precedes the cut.
WITH lines AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS n
    FROM (
        SELECT file_id,
               string_split(if(file_name = 'categories.csv', ltrim(content, chr(65279)), content), chr(10)) AS pieces
        FROM bucket_files
        WHERE file_name IN ('videos.csv', 'categories.csv')
    )
), line_starts AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM lines
), records AS (
    SELECT file_id, record, regexp_replace(string_agg(line, chr(10) ORDER BY n), '\r$', '') AS text
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY file_id ORDER BY n) AS record FROM line_starts)
    GROUP BY file_id, record
), cells AS (
    SELECT file_id, record, unnest(string_split(text, ',')) AS cell,
           generate_subscripts(string_split(text, ','), 1) AS n
    FROM records
    WHERE text <> ''
), cell_starts AS (
    SELECT *, coalesce(sum(length(cell) - length(replace(cell, '"', ''))) OVER (
        PARTITION BY file_id, record ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM cells
), fields AS (
    SELECT file_id, record, field, string_agg(cell, ',' ORDER BY n) AS text
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY file_id, record ORDER BY n) AS field FROM cell_starts)
    GROUP BY file_id, record, field
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY record) - 1 AS record_no,
       list(nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), '') ORDER BY field) AS fields
FROM fields
GROUP BY file_id, record
