SELECT run_id, playlist_id, page_token, unnest(range(len(video_ids)))::INT AS item_no, unnest(video_ids) AS video_id
FROM {{page_answers}}
