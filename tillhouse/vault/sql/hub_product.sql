SELECT md5(product_bk::VARCHAR) AS product_hk, *, 'DUMMYJSON_API' AS record_source
FROM (SELECT product_id AS product_bk, min(load_date) AS load_date FROM product_versions GROUP BY ALL)
WHERE product_bk IS NOT NULL
