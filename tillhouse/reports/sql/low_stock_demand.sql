WITH recent AS (SELECT * FROM stg_orders WHERE order_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30')
SELECT
    product_id,
    product_name,
    category,
    snapshot_date,
    latest_stock_level,
    primary_warehouse,
    count(order_id) AS orders_30d,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue_30d
FROM inventory_latest JOIN dim_product ON product_sk = product_hk LEFT JOIN recent USING (product_id)
WHERE is_low_stock = 1
GROUP BY ALL
