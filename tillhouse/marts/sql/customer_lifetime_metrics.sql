SELECT
    customer_id,
    (sum(total_amount) FILTER (customer_id IS NOT NULL))::DECIMAL(20, 2) AS customer_lifetime_value,
    nullif(count(customer_id), 0) AS customer_total_orders,
    sum(total_amount)::DOUBLE / count(total_amount) AS customer_avg_order_value,
    min(order_date) AS customer_first_order_date,
    max(order_date) AS customer_last_order_date,
    ((SELECT max(order_date) FROM resolved_orders) - max(order_date))::INTEGER AS customer_recency_days
FROM resolved_orders
GROUP BY customer_id
