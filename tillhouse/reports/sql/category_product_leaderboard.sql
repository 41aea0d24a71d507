-- The share is worked out in whole cents, which keeps its rounding exact.
WITH sold AS (
    SELECT
        product_id,
        product_name,
        category,
        count(order_id) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM dim_product LEFT JOIN stg_orders USING (product_id)
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS place,
        (100 * revenue)::HUGEINT AS part,
        nullif(sum(part) OVER (PARTITION BY category), 0) AS whole
    FROM sold
)
SELECT
    * EXCLUDE (place, part, whole),
    place AS rank_in_category,
    round((100000 * part // whole)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(20, 2) AS revenue_share_pct,
    if(place > 10, 'Standard', if(place > 3, 'Top 10', if(place > 1, 'Top 3', 'Category Leader'))) AS performance_tier
FROM placed
