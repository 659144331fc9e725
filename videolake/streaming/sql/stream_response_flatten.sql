SELECT * EXCLUDE (fetched_at, document) FROM {{fetched_documents}}
