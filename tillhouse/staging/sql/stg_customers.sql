SELECT DISTINCT ON (customer_id) * EXCLUDE (load_date)
FROM customer_versions
ORDER BY customer_id, ingested_at DESC
