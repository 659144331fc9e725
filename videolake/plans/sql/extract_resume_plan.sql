-- Lists every request that a run would find unmet, and keeps the first.
WITH runs AS (
    SELECT run_id, channel_id, playlist_id FROM extract_runs LEFT JOIN {{channel_answers}} USING (run_id, channel_id)
), pages AS (
    SELECT p.*, max(page_no) OVER (PARTITION BY run_id) AS last_page_no
    FROM {{walked_pages}} p JOIN runs USING (run_id, playlist_id)
), unmet AS (
    SELECT run_id, 'channel' AS stage, channel_id AS request, 0 AS answered FROM runs WHERE playlist_id IS NULL
    UNION ALL
    SELECT run_id, 'page', '', 1 FROM runs WHERE playlist_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM pages)
    UNION ALL
    SELECT run_id, 'page', page_token, 1 + page_no FROM pages WHERE list_count(video_ids) < len(video_ids)
    UNION ALL
    SELECT run_id, if(list_contains(visited, next_token), 'loop', 'page'), next_token, 2 + page_no
    FROM pages
    WHERE page_no = last_page_no AND next_token IS NOT NULL
    UNION ALL
    SELECT run_id, 'batch', requested_ids, 2 + last_page_no + batch_no
    FROM {{batch_ids}}
    JOIN (SELECT DISTINCT run_id, playlist_id, last_page_no FROM pages) USING (run_id, playlist_id)
    LEFT JOIN {{video_answers}} USING (run_id, requested_ids)
    WHERE documents IS NULL
)
SELECT * FROM unmet QUALIFY answered = min(answered) OVER (PARTITION BY run_id)
