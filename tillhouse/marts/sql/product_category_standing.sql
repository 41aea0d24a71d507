-- The share is worked out in whole cents, which keeps its rounding exact.
WITH per_order AS (
    SELECT
        ranking.product_id,
        category,
        product_total_revenue,
        rank() OVER (PARTITION BY category ORDER BY product_total_revenue DESC NULLS FIRST) AS place,
        (100 * product_total_revenue)::HUGEINT AS part,
        nullif(sum(part) OVER (PARTITION BY category), 0) AS whole
    FROM resolved_orders
    LEFT JOIN dim_product USING (product_id)
    JOIN product_revenue_ranking AS ranking ON resolved_orders.product_id IS NOT DISTINCT FROM ranking.product_id
)
SELECT DISTINCT
    product_id,
    category,
    product_total_revenue,
    place AS product_rank_in_category,
    round((100000 * part // whole)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(20, 2) AS product_category_revenue_share_pct,
    if(place > 10, 'Standard', if(place > 3, 'Top 10', if(place > 1, 'Top 3', 'Category Leader')))
        AS product_performance_tier
FROM per_order
