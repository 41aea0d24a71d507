WITH tested (model, column_name, test, severity, failures) AS (
    SELECT 'fact_orders', 'order_id', 'not_null', 'error', count(*) FROM fact_orders WHERE order_id IS NULL
    UNION ALL SELECT 'fact_orders', 'customer_sk', 'not_null', 'error', count(*)
        FROM fact_orders WHERE customer_sk IS NULL
    UNION ALL SELECT 'fact_orders', 'product_sk', 'not_null', 'warn', count(*) FROM fact_orders WHERE product_sk IS NULL
    UNION ALL SELECT 'fact_orders', 'date_key', 'not_null', 'error', count(*) FROM fact_orders WHERE date_key IS NULL
    UNION ALL SELECT 'fact_orders', 'total_amount', 'not_null', 'error', count(*)
        FROM fact_orders WHERE total_amount IS NULL
    UNION ALL SELECT 'fact_orders', 'status', 'not_null', 'error', count(*) FROM fact_orders WHERE status IS NULL
    UNION ALL SELECT 'fact_orders', 'is_returned', 'not_null', 'error', count(*)
        FROM fact_orders WHERE is_returned IS NULL
    UNION ALL SELECT 'fact_orders', 'order_id', 'unique', 'error', count(order_id)
        FROM (SELECT order_id FROM fact_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_orders', 'total_amount', 'accepted_range', 'error', count(*)
        FROM fact_orders WHERE total_amount <= 0
    UNION ALL SELECT 'fact_orders', 'status', 'accepted_values', 'error', count(DISTINCT status)
        FROM fact_orders WHERE status NOT IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 'fact_orders', 'is_returned', 'accepted_values', 'error', count(DISTINCT is_returned)
        FROM fact_orders WHERE is_returned NOT IN (0, 1)
    UNION ALL SELECT 'fact_orders', 'product_sk', 'relationships', 'warn', count(product_sk)
        FROM fact_orders ANTI JOIN dim_product ON product_sk = product_hk
    UNION ALL SELECT 'fact_orders', 'date_key', 'relationships', 'error', count(date_key)
        FROM fact_orders ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_returns', 'return_id', 'not_null', 'error', count(*)
        FROM fact_returns WHERE return_id IS NULL
    UNION ALL SELECT 'fact_returns', 'order_id', 'not_null', 'error', count(*) FROM fact_returns WHERE order_id IS NULL
    UNION ALL SELECT 'fact_returns', 'customer_sk', 'not_null', 'error', count(*)
        FROM fact_returns WHERE customer_sk IS NULL
    UNION ALL SELECT 'fact_returns', 'product_sk', 'not_null', 'warn', count(*)
        FROM fact_returns WHERE product_sk IS NULL
    UNION ALL SELECT 'fact_returns', 'return_date', 'not_null', 'error', count(*)
        FROM fact_returns WHERE return_date IS NULL
    UNION ALL SELECT 'fact_returns', 'return_reason', 'not_null', 'error', count(*)
        FROM fact_returns WHERE return_reason IS NULL
    UNION ALL SELECT 'fact_returns', 'refund_amount', 'not_null', 'error', count(*)
        FROM fact_returns WHERE refund_amount IS NULL
    UNION ALL SELECT 'fact_returns', 'return_id', 'unique', 'error', count(return_id)
        FROM (SELECT return_id FROM fact_returns GROUP BY return_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_returns', 'refund_amount', 'accepted_range', 'error', count(*)
        FROM fact_returns WHERE refund_amount <= 0
    UNION ALL SELECT 'fact_returns', 'return_reason', 'accepted_values', 'error', count(DISTINCT return_reason)
        FROM fact_returns WHERE return_reason NOT IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND')
    UNION ALL SELECT 'fact_returns', 'product_sk', 'relationships', 'warn', count(product_sk)
        FROM fact_returns ANTI JOIN dim_product ON product_sk = product_hk
    UNION ALL SELECT 'fact_returns', 'date_key', 'relationships', 'warn', count(date_key)
        FROM fact_returns ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_inventory', 'snapshot_id', 'not_null', 'error', count(*)
        FROM fact_inventory WHERE snapshot_id IS NULL
    UNION ALL SELECT 'fact_inventory', 'snapshot_date', 'not_null', 'error', count(*)
        FROM fact_inventory WHERE snapshot_date IS NULL
    UNION ALL SELECT 'fact_inventory', 'warehouse_location', 'not_null', 'error', count(*)
        FROM fact_inventory WHERE warehouse_location IS NULL
    UNION ALL SELECT 'fact_inventory', 'stock_level', 'not_null', 'error', count(*)
        FROM fact_inventory WHERE stock_level IS NULL
    UNION ALL SELECT 'fact_inventory', 'product_sk', 'not_null', 'warn', count(*)
        FROM fact_inventory WHERE product_sk IS NULL
    UNION ALL SELECT 'fact_inventory', 'snapshot_id', 'unique', 'error', count(snapshot_id)
        FROM (SELECT snapshot_id FROM fact_inventory GROUP BY snapshot_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_inventory', 'stock_level', 'accepted_range', 'error', count(*)
        FROM fact_inventory WHERE stock_level < 0
    UNION ALL SELECT 'fact_inventory', 'warehouse_location', 'accepted_values', 'error',
        count(DISTINCT warehouse_location)
        FROM fact_inventory WHERE warehouse_location NOT IN ('US-WEST', 'US-EAST', 'EU-CENTRAL', 'APAC')
    UNION ALL SELECT 'fact_inventory', 'is_out_of_stock', 'accepted_values', 'error', count(DISTINCT is_out_of_stock)
        FROM fact_inventory WHERE is_out_of_stock NOT IN (0, 1)
    UNION ALL SELECT 'fact_inventory', 'is_low_stock', 'accepted_values', 'error', count(DISTINCT is_low_stock)
        FROM fact_inventory WHERE is_low_stock NOT IN (0, 1)
    UNION ALL SELECT 'fact_inventory', 'product_sk', 'relationships', 'warn', count(product_sk)
        FROM fact_inventory ANTI JOIN dim_product ON product_sk = product_hk
    UNION ALL SELECT 'fact_inventory', 'date_key', 'relationships', 'warn', count(date_key)
        FROM fact_inventory ANTI JOIN dim_date USING (date_key)
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome
FROM tested
