SELECT order_id, product_id, order_date, (sum(total_amount) OVER recent)::DECIMAL(20, 2) AS product_30d_rolling_revenue
FROM resolved_orders
WINDOW recent AS (PARTITION BY product_id ORDER BY order_date - DATE '1970-01-01' RANGE 30 PRECEDING)
