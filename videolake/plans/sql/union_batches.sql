SELECT b.run_id, b.playlist_id, b.batch_no, d.item_no, d.video_id
FROM {{batch_ids}} b
JOIN {{video_answers}} a USING (run_id, requested_ids)
JOIN {{fetched_documents}} d ON d.response_id = a.response_id
