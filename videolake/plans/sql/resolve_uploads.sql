SELECT run_id, channel_id, playlist_id FROM extract_runs LEFT JOIN {{channel_answers}} USING (run_id, channel_id)
