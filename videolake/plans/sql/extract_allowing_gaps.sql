SELECT run_id, nullif(COLUMNS(['publish', 'title', 'language', 'category', 'view', 'like', 'comments']), '')
FROM {{archived_run_documents}}
