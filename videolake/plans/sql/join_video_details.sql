SELECT response_id, item_no, run_id, video_id, snapshot_id, title, view_text AS "view"
FROM (
    SELECT response_id, run_id, unnest(range(len(video_ids)))::INT AS item_no, unnest(video_ids) AS video_id
    FROM {{page_answers}}
)
JOIN {{latest_videos}} USING (video_id)
