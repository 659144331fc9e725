SELECT run_id, playlist_id, (first_pos + unnest(range(len(video_ids))))::INT AS pos, page_no,
       unnest(video_ids) AS video_id, complete
FROM {{walked_pages}}
