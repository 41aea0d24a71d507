WITH earlier AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_versions
    WHERE ingested_at <= TIMESTAMP '2025-03-31 23:00:00'
    ORDER BY order_id, ingested_at DESC
),
sides AS (
    SELECT false AS is_now, order_date, total_amount, false AS is_new FROM earlier
    UNION ALL
    SELECT true, order_date, total_amount, order_id NOT IN (SELECT order_id FROM earlier) FROM stg_orders
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (NOT is_now) AS orders_then,
    count(*) FILTER (is_now) AS orders_now,
    count(*) FILTER (is_new) AS new_orders,
    coalesce(sum(total_amount) FILTER (NOT is_now), 0)::DECIMAL(20, 2) AS revenue_then,
    coalesce(sum(total_amount) FILTER (is_now), 0)::DECIMAL(20, 2) AS revenue_now,
    (revenue_now - revenue_then)::DECIMAL(20, 2) AS revenue_change
FROM sides
GROUP BY order_month
