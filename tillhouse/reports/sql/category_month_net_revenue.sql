WITH per_order AS (
    SELECT
        *,
        (SELECT sum(refund_amount) FROM stg_returns WHERE stg_returns.order_id = resolved_orders.order_id) AS refund
    FROM resolved_orders LEFT JOIN dim_product USING (product_id)
)
SELECT
    category,
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_count,
    count(*) FILTER (is_returned = 1) AS returned_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gross_revenue,
    coalesce(sum(refund), 0)::DECIMAL(20, 2) AS refunds,
    (gross_revenue - refunds)::DECIMAL(20, 2) AS net_revenue
FROM per_order
GROUP BY category, order_month
