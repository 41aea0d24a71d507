SELECT
    flat.* EXCLUDE (order_value_tier),
    life.customer_lifetime_value,
    life.customer_total_orders,
    life.customer_avg_order_value,
    timeline.* EXCLUDE (order_id, customer_id, order_date),
    life.customer_first_order_date,
    life.customer_last_order_date,
    buyers.customer_revenue_rank,
    running.* EXCLUDE (order_id, customer_id, order_date),
    life.customer_recency_days,
    rfm.customer_frequency_quartile,
    rfm.customer_monetary_quartile,
    sellers.product_revenue_rank,
    standing.product_rank_in_category,
    standing.product_category_revenue_share_pct,
    rolling.product_30d_rolling_revenue,
    rates.product_return_rate_pct,
    growth.* EXCLUDE (category, order_year, order_month),
    rfm.customer_segment,
    flat.order_value_tier,
    standing.product_performance_tier
FROM orders_enriched AS flat
LEFT JOIN category_month_growth AS growth USING (category, order_year, order_month)
JOIN customer_order_timeline AS timeline USING (order_id)
JOIN customer_running_totals AS running USING (order_id)
JOIN product_rolling_revenue AS rolling USING (order_id)
JOIN order_rfm_segments AS rfm USING (order_id)
JOIN customer_lifetime_metrics AS life ON flat.customer_id IS NOT DISTINCT FROM life.customer_id
JOIN customer_revenue_ranking AS buyers ON flat.customer_id IS NOT DISTINCT FROM buyers.customer_id
JOIN product_revenue_ranking AS sellers ON flat.product_id IS NOT DISTINCT FROM sellers.product_id
JOIN product_category_standing AS standing ON flat.product_id IS NOT DISTINCT FROM standing.product_id
JOIN product_return_rate AS rates ON flat.product_id IS NOT DISTINCT FROM rates.product_id
