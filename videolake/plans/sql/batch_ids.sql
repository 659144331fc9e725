SELECT run_id, playlist_id, (pos // 50)::INT AS batch_no, count(*)::INT AS id_count,
       string_agg(video_id, ',' ORDER BY pos) AS requested_ids
FROM (
    SELECT run_id, playlist_id, first_pos + unnest(range(len(video_ids))) AS pos, unnest(video_ids) AS video_id
    FROM {{walked_pages}}
    WHERE complete AND all_named
)
GROUP BY ALL
