SELECT md5(order_bk::VARCHAR) AS order_hk, *, 'ORDERS_API' AS record_source
FROM (SELECT order_id AS order_bk, min(load_date) AS load_date FROM order_versions GROUP BY ALL)
WHERE order_bk IS NOT NULL
