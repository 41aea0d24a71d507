SELECT *
FROM (
    SELECT
        *,
        concat_ws(
            ',',
            if(total_amount > 0, NULL, 'amount'),
            if(customer_id IN (SELECT customer_id FROM stg_customers), NULL, 'customer'),
            if(order_date IS NOT NULL, NULL, 'date'),
            if(status IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED'), NULL, 'status')
        ) AS broken_rules
    FROM stg_orders
)
WHERE broken_rules <> ''
