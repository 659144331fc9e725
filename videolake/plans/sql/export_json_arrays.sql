SELECT video_id, publish, title, language, category, "view", "like", comments
FROM {{fetched_documents}}
WHERE response_id IN (SELECT response_id FROM {{video_answers}})
