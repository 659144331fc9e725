SELECT nullif(COLUMNS(*), '') FROM staged_videos
