WITH scored AS (
    SELECT
        order_id,
        metrics.*,
        ntile(4) OVER (ORDER BY customer_total_orders NULLS LAST, order_id) AS frequency,
        ntile(4) OVER (ORDER BY customer_lifetime_value NULLS LAST, order_id) AS monetary,
        if(customer_recency_days <= 30, 'recent', if(customer_recency_days > 180, 'long ago', 'other')) AS recency
    FROM resolved_orders
    JOIN customer_lifetime_metrics AS metrics ON resolved_orders.customer_id IS NOT DISTINCT FROM metrics.customer_id
)
SELECT
    order_id,
    customer_id,
    customer_total_orders,
    customer_lifetime_value,
    customer_recency_days,
    frequency::INTEGER AS customer_frequency_quartile,
    monetary::INTEGER AS customer_monetary_quartile,
    customer_segment
FROM scored JOIN segment_by_scores USING (frequency, monetary, recency)
