WITH scored AS (
    SELECT
        *,
        1 + 4 * (rank() OVER (ORDER BY customer_total_orders) - 1) // count(*) OVER () AS frequency,
        1 + 4 * (rank() OVER (ORDER BY coalesce(customer_lifetime_value, 0)) - 1) // count(*) OVER () AS monetary,
        if(customer_recency_days <= 30, 'recent', if(customer_recency_days > 180, 'long ago', 'other')) AS recency
    FROM customer_lifetime_metrics
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    customer_total_orders,
    customer_lifetime_value,
    customer_recency_days,
    frequency::INTEGER AS frequency_quartile,
    monetary::INTEGER AS monetary_quartile,
    customer_segment
FROM scored JOIN segment_by_scores USING (frequency, monetary, recency)
