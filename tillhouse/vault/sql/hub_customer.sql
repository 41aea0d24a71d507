SELECT md5(customer_bk::VARCHAR) AS customer_hk, *, 'DUMMYJSON_API' AS record_source
FROM (SELECT customer_id AS customer_bk, min(load_date) AS load_date FROM customer_versions GROUP BY ALL)
WHERE customer_bk IS NOT NULL
