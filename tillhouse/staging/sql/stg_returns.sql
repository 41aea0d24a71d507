SELECT DISTINCT ON (return_id) * EXCLUDE (load_date)
FROM return_versions
ORDER BY return_id, ingested_at DESC
