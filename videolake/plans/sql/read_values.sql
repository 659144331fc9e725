-- The rows of the enclosing query's table `staged`, with what their text is read as.
SELECT * EXCLUDE (trimmed),
       CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN try_cast(trimmed AS TIMESTAMP) END AS published_at,
       if(language = 'en', 'EN', 'None') AS lang,
       CASE WHEN "view" SIMILAR TO '\s*[+-]?[0-9]+\s*' THEN try_cast("view" AS INT) END AS view_count,
       CASE WHEN "like" SIMILAR TO '\s*[+-]?[0-9]+\s*' THEN try_cast("like" AS INT) END AS like_count,
       CASE WHEN comments SIMILAR TO '\s*[+-]?[0-9]+\s*' THEN try_cast(comments AS INT) END AS comment_count
FROM (
    SELECT *, replace(replace(publish, 'T', ' '), 'Z', '') AS cleaned,
           regexp_replace(cleaned, '^\s+|\s+$', '', 'g') AS trimmed
    FROM staged
)
