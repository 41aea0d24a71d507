SELECT
    product_id,
    count(*) AS order_count,
    count(*) FILTER (is_returned = 1) AS returned_orders,
    round(100000 * returned_orders // order_count * 0.001, 2)::DECIMAL(5, 2) AS product_return_rate_pct
FROM resolved_orders
GROUP BY product_id
