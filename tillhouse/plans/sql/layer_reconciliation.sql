WITH pairs (source_table, target_table, staged_key, stored_key, differs) AS (
    SELECT 'stg_customers', 'hub_customer', customer_id::TEXT, customer_bk::TEXT, false
    FROM stg_customers FULL JOIN hub_customer ON customer_id = customer_bk
    UNION ALL
    SELECT 'stg_products', 'hub_product', product_id::TEXT, product_bk::TEXT, false
    FROM stg_products FULL JOIN hub_product ON product_id = product_bk
    UNION ALL
    SELECT 'stg_orders', 'hub_order', order_id, order_bk, false
    FROM stg_orders FULL JOIN hub_order ON order_id = order_bk
    UNION ALL
    SELECT
        'stg_customers', 'dim_customer', s.customer_id::TEXT, t.customer_id::TEXT,
        (s.first_name, s.last_name, s.email, s.phone, s.shipping_address, s.city, s.state, s.country)
        IS DISTINCT FROM (t.first_name, t.last_name, t.email, t.phone, t.shipping_address, t.city, t.state, t.country)
    FROM stg_customers AS s FULL JOIN dim_customer AS t ON s.customer_id = t.customer_id
    UNION ALL
    SELECT
        'stg_products', 'dim_product', s.product_id::TEXT, t.product_id::TEXT,
        (s.product_name, s.brand, s.category, s.price, s.stock_quantity, s.rating)
        IS DISTINCT FROM (t.product_name, t.brand, t.category, t.price, t.stock_quantity, t.rating)
    FROM stg_products AS s FULL JOIN dim_product AS t ON s.product_id = t.product_id
    UNION ALL
    SELECT
        'stg_orders', 'fact_orders', s.order_id, t.order_id,
        (s.order_date, s.status, s.total_amount) IS DISTINCT FROM (t.order_date, t.status, t.total_amount)
    FROM stg_orders AS s FULL JOIN fact_orders AS t ON s.order_id = t.order_id
    UNION ALL
    SELECT
        'stg_returns', 'fact_returns', s.return_id, t.return_id,
        (s.order_id, s.return_date, s.return_reason, s.refund_amount)
        IS DISTINCT FROM (t.order_id, t.return_date, t.return_reason, t.refund_amount)
    FROM stg_returns AS s FULL JOIN fact_returns AS t ON s.return_id = t.return_id
    UNION ALL
    SELECT
        'stg_orders', 'wide_orders', s.order_id, t.order_id,
        (s.order_date, s.status, s.total_amount) IS DISTINCT FROM (t.order_date, t.status, t.total_amount)
    FROM stg_orders AS s FULL JOIN wide_orders AS t ON s.order_id = t.order_id
    UNION ALL
    SELECT
        'stg_customers', 'customer_snapshot', s.customer_id::TEXT, t.customer_id::TEXT,
        (s.email, s.shipping_address, s.phone) IS DISTINCT FROM (t.email, t.shipping_address, t.phone)
    FROM stg_customers AS s
    FULL JOIN (FROM customer_snapshot WHERE valid_to IS NULL) AS t ON s.customer_id = t.customer_id
    UNION ALL
    SELECT
        'stock_counts', 'fact_inventory', s.snapshot_id, t.snapshot_id,
        (s.snapshot_date, s.warehouse_location, s.stock_level)
        IS DISTINCT FROM (t.snapshot_date, t.warehouse_location, t.stock_level)
    FROM stock_counts AS s FULL JOIN fact_inventory AS t ON s.snapshot_id = t.snapshot_id
),
declared (source_table, target_table) AS (
    VALUES
        ('stg_customers', 'hub_customer'), ('stg_products', 'hub_product'), ('stg_orders', 'hub_order'),
        ('stg_customers', 'dim_customer'), ('stg_products', 'dim_product'),
        ('stg_orders', 'fact_orders'), ('stg_returns', 'fact_returns'), ('stg_orders', 'wide_orders'),
        ('stg_customers', 'customer_snapshot'), ('stock_counts', 'fact_inventory')
)
SELECT
    source_table,
    target_table,
    count(DISTINCT staged_key) AS staged_keys,
    count(staged_key) FILTER (stored_key IS NULL) AS missing_keys,
    count(DISTINCT staged_key) FILTER (stored_key IS NOT NULL AND differs) AS differing_keys,
    count(stored_key) - (staged_keys - missing_keys) AS surplus_rows
FROM declared LEFT JOIN pairs USING (source_table, target_table)
GROUP BY source_table, target_table
