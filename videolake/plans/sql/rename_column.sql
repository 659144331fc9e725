SELECT title, yt_category FROM {{join_category}}
