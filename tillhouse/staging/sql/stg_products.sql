SELECT DISTINCT ON (product_id) * EXCLUDE (load_date)
FROM product_versions
ORDER BY product_id, ingested_at DESC
