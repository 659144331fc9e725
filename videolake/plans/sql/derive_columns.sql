SELECT publish, title, language, category, "view", "like", comments,
       published_at::DATE AS publish_date, hour(published_at)::INT AS publish_hour
FROM {{staged_values}}
