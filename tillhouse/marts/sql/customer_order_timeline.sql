SELECT
    order_id,
    customer_id,
    order_date,
    row_number() OVER history AS customer_order_sequence,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_last_order,
    lead(order_date) OVER history AS next_order_date
FROM resolved_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
