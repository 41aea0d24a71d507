WITH tested (model, column_name, test, severity, failures) AS (
    SELECT 'stg_products', 'product_id', 'not_null', 'error', count(*) FROM stg_products WHERE product_id IS NULL
    UNION ALL SELECT 'stg_products', 'product_name', 'not_null', 'error', count(*)
        FROM stg_products WHERE product_name IS NULL
    UNION ALL SELECT 'stg_products', 'price', 'not_null', 'error', count(*) FROM stg_products WHERE price IS NULL
    UNION ALL SELECT 'stg_products', 'category', 'not_null', 'error', count(*) FROM stg_products WHERE category IS NULL
    UNION ALL SELECT 'stg_products', 'brand', 'not_null', 'warn', count(*) FROM stg_products WHERE brand IS NULL
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', 'error', count(product_id)
        FROM (SELECT product_id FROM stg_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_products', 'price', 'accepted_range', 'error', count(*) FROM stg_products WHERE price <= 0
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', 'error', count(*)
        FROM stg_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', 'error', count(*) FROM stg_customers WHERE email IS NULL
    UNION ALL SELECT 'stg_customers', 'first_name', 'not_null', 'error', count(*)
        FROM stg_customers WHERE first_name IS NULL
    UNION ALL SELECT 'stg_customers', 'last_name', 'not_null', 'error', count(*)
        FROM stg_customers WHERE last_name IS NULL
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', 'error', count(customer_id)
        FROM (SELECT customer_id FROM stg_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_customers', 'email', 'unique', 'error', count(email)
        FROM (SELECT email FROM stg_customers GROUP BY email HAVING count(*) > 1)
    UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', 'error', count(*) FROM stg_orders WHERE order_id IS NULL
    UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', 'error', count(*)
        FROM stg_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_orders', 'product_id', 'not_null', 'warn', count(*) FROM stg_orders WHERE product_id IS NULL
    UNION ALL SELECT 'stg_orders', 'status', 'not_null', 'error', count(*) FROM stg_orders WHERE status IS NULL
    UNION ALL SELECT 'stg_orders', 'total_amount', 'not_null', 'error', count(*)
        FROM stg_orders WHERE total_amount IS NULL
    UNION ALL SELECT 'stg_orders', 'order_date', 'not_null', 'error', count(*) FROM stg_orders WHERE order_date IS NULL
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique', 'error', count(order_id)
        FROM (SELECT order_id FROM stg_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_orders', 'total_amount', 'accepted_range', 'error', count(*)
        FROM stg_orders WHERE total_amount <= 0
    UNION ALL SELECT 'stg_orders', 'status', 'accepted_values', 'error', count(DISTINCT status)
        FROM stg_orders WHERE status NOT IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships', 'error', count(customer_id)
        FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL SELECT 'stg_orders', 'product_id', 'relationships', 'warn', count(product_id)
        FROM stg_orders ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'stg_returns', 'return_id', 'not_null', 'error', count(*) FROM stg_returns WHERE return_id IS NULL
    UNION ALL SELECT 'stg_returns', 'order_id', 'not_null', 'error', count(*) FROM stg_returns WHERE order_id IS NULL
    UNION ALL SELECT 'stg_returns', 'customer_id', 'not_null', 'error', count(*)
        FROM stg_returns WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_returns', 'return_reason', 'not_null', 'error', count(*)
        FROM stg_returns WHERE return_reason IS NULL
    UNION ALL SELECT 'stg_returns', 'return_date', 'not_null', 'error', count(*)
        FROM stg_returns WHERE return_date IS NULL
    UNION ALL SELECT 'stg_returns', 'refund_amount', 'not_null', 'error', count(*)
        FROM stg_returns WHERE refund_amount IS NULL
    UNION ALL SELECT 'stg_returns', 'return_id', 'unique', 'error', count(return_id)
        FROM (SELECT return_id FROM stg_returns GROUP BY return_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_returns', 'refund_amount', 'accepted_range', 'error', count(*)
        FROM stg_returns WHERE refund_amount <= 0
    UNION ALL SELECT 'stg_returns', 'return_reason', 'accepted_values', 'error', count(DISTINCT return_reason)
        FROM stg_returns WHERE return_reason NOT IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND')
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome
FROM tested
