WITH objects AS (
    SELECT fetched_at, list_distinct(list_concat(
        json_keys(document),
        ['snippet.' || name FOR name IN json_keys(document, '$.snippet')],
        ['statistics.' || name FOR name IN json_keys(document, '$.statistics')]
    )) AS paths
    FROM {{fetched_documents}}
    WHERE json_type(document) = 'OBJECT'
)
SELECT path, count(*) AS document_count, count(*) / (SELECT count(*) FROM objects) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT fetched_at, unnest(paths) AS path FROM objects)
GROUP BY path
