WITH used AS (
    SELECT list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS terms,
           ln(1 + view_count::DOUBLE) AS y
    FROM {{distinct_videos}}
    WHERE title IS NOT NULL AND view_count >= 0
)
SELECT term, count(*) AS videos, exp(avg(y) - (SELECT avg(y) FROM used)) AS lift
FROM (SELECT unnest(terms) AS term, y FROM used)
GROUP BY term
HAVING count(*) >= 5
