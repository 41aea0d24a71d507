WITH tested (model, column_name, test, severity, failures) AS (
    SELECT 'dim_product', 'product_hk', 'not_null', 'error', count(*) FROM dim_product WHERE product_hk IS NULL
    UNION ALL SELECT 'dim_product', 'product_id', 'not_null', 'error', count(*)
        FROM dim_product WHERE product_id IS NULL
    UNION ALL SELECT 'dim_product', 'product_name', 'not_null', 'error', count(*)
        FROM dim_product WHERE product_name IS NULL
    UNION ALL SELECT 'dim_product', 'price', 'not_null', 'error', count(*) FROM dim_product WHERE price IS NULL
    UNION ALL SELECT 'dim_product', 'category', 'not_null', 'error', count(*) FROM dim_product WHERE category IS NULL
    UNION ALL SELECT 'dim_product', 'product_hk', 'unique', 'error', count(product_hk)
        FROM (SELECT product_hk FROM dim_product GROUP BY product_hk HAVING count(*) > 1)
    UNION ALL SELECT 'dim_product', 'product_id', 'unique', 'error', count(product_id)
        FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_product', 'price', 'accepted_range', 'error', count(*) FROM dim_product WHERE price <= 0
    UNION ALL SELECT 'dim_customer', 'customer_hk', 'not_null', 'error', count(*)
        FROM dim_customer WHERE customer_hk IS NULL
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', 'error', count(*)
        FROM dim_customer WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_customer', 'email', 'not_null', 'error', count(*) FROM dim_customer WHERE email IS NULL
    UNION ALL SELECT 'dim_customer', 'first_name', 'not_null', 'error', count(*)
        FROM dim_customer WHERE first_name IS NULL
    UNION ALL SELECT 'dim_customer', 'last_name', 'not_null', 'error', count(*)
        FROM dim_customer WHERE last_name IS NULL
    UNION ALL SELECT 'dim_customer', 'customer_hk', 'unique', 'error', count(customer_hk)
        FROM (SELECT customer_hk FROM dim_customer GROUP BY customer_hk HAVING count(*) > 1)
    UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', 'error', count(customer_id)
        FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_customer', 'email', 'unique', 'error', count(email)
        FROM (SELECT email FROM dim_customer GROUP BY email HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'date_key', 'not_null', 'error', count(*) FROM dim_date WHERE date_key IS NULL
    UNION ALL SELECT 'dim_date', 'year', 'not_null', 'error', count(*) FROM dim_date WHERE year IS NULL
    UNION ALL SELECT 'dim_date', 'month', 'not_null', 'error', count(*) FROM dim_date WHERE month IS NULL
    UNION ALL SELECT 'dim_date', 'day', 'not_null', 'error', count(*) FROM dim_date WHERE day IS NULL
    UNION ALL SELECT 'dim_date', 'date_key', 'unique', 'error', count(date_key)
        FROM (SELECT date_key FROM dim_date GROUP BY date_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'month', 'accepted_range', 'error', count(*)
        FROM dim_date WHERE month NOT BETWEEN 1 AND 12
    UNION ALL SELECT 'dim_date', 'day', 'accepted_range', 'error', count(*) FROM dim_date WHERE day NOT BETWEEN 1 AND 31
    UNION ALL SELECT 'dim_date', 'quarter', 'accepted_values', 'error', count(DISTINCT quarter)
        FROM dim_date WHERE quarter NOT IN (1, 2, 3, 4)
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome
FROM tested
