WITH strays (model, column_name, bad_value) AS (
    SELECT 'stg_orders', 'status', status
    FROM stg_orders
    WHERE status NOT IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL
    SELECT 'stg_returns', 'return_reason', return_reason
    FROM stg_returns
    WHERE return_reason NOT IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND')
    UNION ALL
    SELECT 'fact_inventory', 'warehouse_location', warehouse_location
    FROM fact_inventory
    WHERE warehouse_location NOT IN ('US-WEST', 'US-EAST', 'EU-CENTRAL', 'APAC')
)
SELECT *, count(*) AS row_count
FROM strays
GROUP BY ALL
