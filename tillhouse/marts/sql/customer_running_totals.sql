SELECT
    order_id,
    customer_id,
    order_date,
    (sum(total_amount) OVER so_far)::DECIMAL(20, 2) AS customer_running_revenue,
    (sum(is_returned) OVER so_far)::BIGINT AS customer_running_return_count
FROM resolved_orders
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
