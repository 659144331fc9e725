SELECT "view", "like", comments, view_count, like_count, comment_count FROM {{staged_values}}
