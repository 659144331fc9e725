-- The pages that each scan visits, one step at a time.
WITH RECURSIVE readable AS (
    SELECT run_id, playlist_id, page_token, next_token, video_ids FROM {{page_answers}} WHERE video_ids IS NOT NULL
), walk AS (
    SELECT *, 0 AS page_no, 0::BIGINT AS first_pos, [page_token] AS visited FROM readable WHERE page_token = ''
    UNION ALL
    SELECT p.*, w.page_no + 1, w.first_pos + len(w.video_ids), list_append(w.visited, p.page_token)
    FROM walk w
    JOIN readable p ON p.run_id = w.run_id AND p.playlist_id = w.playlist_id AND p.page_token = w.next_token
    WHERE NOT list_contains(w.visited, p.page_token)
)
SELECT *,
       bool_or(next_token IS NULL) OVER scan AS complete,
       bool_and(list_count(video_ids) = len(video_ids)) OVER scan AS all_named
FROM walk
WINDOW scan AS (PARTITION BY run_id, playlist_id)
