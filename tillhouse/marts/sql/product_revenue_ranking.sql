SELECT
    product_id,
    (sum(total_amount) FILTER (product_id IS NOT NULL))::DECIMAL(20, 2) AS product_total_revenue,
    dense_rank() OVER (ORDER BY product_total_revenue DESC NULLS FIRST) AS product_revenue_rank
FROM resolved_orders
GROUP BY product_id
