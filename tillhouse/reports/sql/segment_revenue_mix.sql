SELECT
    country,
    customer_segment,
    order_value_tier,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (is_returned = 1) AS returned_orders,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM wide_orders
GROUP BY ALL
