-- Each customer as staged at each load that brought a document of theirs.
SELECT DISTINCT ON (customer_id, load_date) *, md5(concat(email, phone, shipping_address, city, state)) AS hash_diff
FROM customer_versions
WHERE customer_id IS NOT NULL
ORDER BY customer_id, load_date, ingested_at DESC
