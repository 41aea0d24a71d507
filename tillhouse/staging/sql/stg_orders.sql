SELECT DISTINCT ON (order_id) * EXCLUDE (load_date)
FROM order_versions
ORDER BY order_id, ingested_at DESC
