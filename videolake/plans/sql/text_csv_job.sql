SELECT nullif(s.title, '') AS title, nullif("view", '') AS "view", nullif("like", '') AS "like",
       nullif(comments, '') AS comments,
       CASE WHEN publish <> '' THEN string_split(cleaned, ' ')[1] END AS publish_date,
       string_split(cleaned, ' ')[2] AS publish_time,
       hour(published_at)::INT AS hour, nullif(c.title, '') AS yt_category, lang
FROM {{staged_values}} s
LEFT JOIN video_categories c ON c.id = nullif(s.category, '')
