WITH orphans (model, column_name, missing_id, ingested_at) AS (
    SELECT 'stg_orders', 'customer_id', customer_id::VARCHAR, ingested_at
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_orders', 'product_id', product_id::VARCHAR, ingested_at
    FROM stg_orders ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'stg_returns', 'order_id', order_id, ingested_at
    FROM stg_returns ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'stg_returns', 'customer_id', customer_id::VARCHAR, ingested_at
    FROM stg_returns ANTI JOIN stg_customers USING (customer_id)
)
SELECT
    model,
    column_name,
    missing_id,
    count(*) AS row_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
