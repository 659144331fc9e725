-- The documents of the fully fetched runs, and whether all of a run's have the required fields.
SELECT d.*, b.batch_no,
       bool_and(d.publish || d.title || d.category || d."view" || d."like" IS NOT NULL)
           OVER (PARTITION BY r.run_id) AS run_is_valid
FROM extract_runs r
JOIN {{channel_answers}} c ON c.run_id = r.run_id AND c.channel_id = r.channel_id
JOIN {{batch_ids}} b ON b.run_id = r.run_id AND b.playlist_id = c.playlist_id
JOIN {{video_answers}} a ON a.run_id = r.run_id AND a.requested_ids = b.requested_ids
JOIN {{fetched_documents}} d ON d.response_id = a.response_id
WHERE r.run_id NOT IN (SELECT run_id FROM {{extract_resume_plan}})
