SELECT run_id, 'unfetched' AS status, stage AS cause FROM {{extract_resume_plan}}
UNION ALL
SELECT run_id, 'invalid', string_agg(DISTINCT missing_field, ',' ORDER BY missing_field)
FROM {{required_field_violations}}
WHERE response_id IN (SELECT response_id FROM {{archived_run_documents}})
GROUP BY run_id
