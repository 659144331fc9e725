WITH counts AS (
    SELECT run_id, bool_and(run_is_valid) AS is_valid, count(*) AS archived,
           sum(greatest(1, (SELECT count(*) FROM video_categories c WHERE c.id = nullif(d.category, '')))) AS loaded
    FROM {{archived_run_documents}} d
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN stage IS NOT NULL THEN 'unfetched' WHEN NOT is_valid THEN 'invalid' ELSE 'loaded' END AS status,
       coalesce(counts.archived, 0) AS archived,
       if(is_valid, counts.archived, 0) AS staged,
       if(is_valid, counts.loaded, 0)::BIGINT AS loaded
FROM extract_runs
LEFT JOIN counts USING (run_id)
LEFT JOIN {{extract_resume_plan}} USING (run_id)
