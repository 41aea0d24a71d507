-- Each product as staged at each load that brought a document of it.
SELECT DISTINCT ON (product_id, load_date) *, md5(product_name || price || stock_quantity) AS hash_diff
FROM product_versions
WHERE product_id IS NOT NULL
ORDER BY product_id, load_date, ingested_at DESC
