SELECT
    customer_id,
    customer_lifetime_value,
    dense_rank() OVER (ORDER BY customer_lifetime_value DESC NULLS FIRST) AS customer_revenue_rank
FROM customer_lifetime_metrics
