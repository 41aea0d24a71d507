-- Stages every load in full, and judges each on its own.
WITH loads AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_day
    FROM feed_rows WHERE table_name != 'raw_inventory'
),
products AS (
    SELECT DISTINCT ON (load_day, product_id)
        load_day, product_id, product_name, price, rating, stock_quantity, load_date
    FROM loads LEFT JOIN product_versions ON load_date::DATE <= load_day ORDER BY ingested_at DESC
),
customers AS (
    SELECT *, count(email) OVER (PARTITION BY load_day, email) AS sharing FROM (
        SELECT DISTINCT ON (load_day, customer_id) load_day, customer_id, email, load_date
        FROM loads LEFT JOIN customer_versions ON load_date::DATE <= load_day ORDER BY ingested_at DESC
    )
),
placed AS (
    SELECT DISTINCT ON (load_day, order_id) load_day, order_id, status, order_date, total_amount, load_date
    FROM loads LEFT JOIN order_versions ON load_date::DATE <= load_day ORDER BY ingested_at DESC
),
returned AS (
    SELECT DISTINCT ON (load_day, return_id) load_day, return_id, return_reason, return_date, refund_amount, load_date
    FROM loads LEFT JOIN return_versions ON load_date::DATE <= load_day ORDER BY ingested_at DESC
),
present (load_day, source_table, rule_no, rule, column_name, holds) AS (
    SELECT load_day, 'stg_products', 1, 'exists', 'product_id', true FROM loads
    UNION ALL SELECT load_day, 'stg_orders', 1, 'exists', 'order_id', true FROM loads
),
counted (load_day, source_table, rule_no, rule, column_name, unexpected) AS (
    SELECT load_day, source_table, found[1], found[2], found[3], found[4] FROM (
        SELECT load_day, 'stg_products' AS source_table, unnest([
            (2, 'not_null', 'product_id', count(load_date) - count(product_id)),
            (3, 'unique', 'product_id', count(product_id) - count(DISTINCT product_id)),
            (4, 'not_null', 'product_name', count(load_date) - count(product_name)),
            (5, 'between', 'price', count(*) FILTER (price NOT BETWEEN 0 AND 100000)),
            (8, 'between', 'rating', count(*) FILTER (rating NOT BETWEEN 0 AND 5)),
            (9, 'between', 'stock_quantity', count(*) FILTER (stock_quantity NOT BETWEEN 0 AND 100000))
        ]) AS found FROM products GROUP BY load_day
        UNION ALL SELECT load_day, 'stg_customers', unnest([
            (1, 'not_null', 'customer_id', count(load_date) - count(customer_id)),
            (2, 'unique', 'customer_id', count(customer_id) - count(DISTINCT customer_id)),
            (3, 'regex', 'email', count(*) FILTER (NOT regexp_full_match(email, '[^@]+@[^@]+\.[^@]+'))),
            (5, 'unique', 'email', count(*) FILTER (sharing > 1))
        ]) FROM customers GROUP BY load_day
        UNION ALL SELECT load_day, 'stg_orders', unnest([
            (2, 'not_null', 'order_id', count(load_date) - count(order_id)),
            (3, 'unique', 'order_id', count(order_id) - count(DISTINCT order_id)),
            (4, 'in_set', 'status', count(*) FILTER (status NOT IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED'))),
            (5, 'between', 'order_date', count(*) FILTER (order_date NOT BETWEEN '2020-01-01' AND load_day)),
            (7, 'between', 'total_amount', count(*) FILTER (total_amount NOT BETWEEN 0.01 AND 100000))
        ]) FROM placed GROUP BY load_day
        UNION ALL SELECT load_day, 'stg_returns', unnest([
            (1, 'not_null', 'return_id', count(load_date) - count(return_id)),
            (2, 'in_set', 'return_reason',
                count(*) FILTER (return_reason NOT IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND'))),
            (3, 'between', 'return_date', count(*) FILTER (return_date NOT BETWEEN '2020-01-01' AND load_day)),
            (4, 'between', 'refund_amount', count(*) FILTER (refund_amount NOT BETWEEN 0.01 AND 100000))
        ]) FROM returned GROUP BY load_day
    )
),
measured (load_day, source_table, rule_no, rule, column_name, observed, holds) AS (
    SELECT load_day, 'stg_products', 6, 'row_count', 'N/A', count(load_date)::DOUBLE AS seen, seen BETWEEN 1 AND 100000
        FROM products GROUP BY load_day
    UNION ALL SELECT load_day, 'stg_products', 7, 'mean', 'price', avg(price) AS seen, seen BETWEEN 5 AND 2000
        FROM products GROUP BY load_day
    UNION ALL SELECT load_day, 'stg_customers', 4, 'row_count', 'N/A', count(load_date) AS seen, seen = 100
        FROM customers GROUP BY load_day
    UNION ALL SELECT load_day, 'stg_orders', 8, 'mean', 'total_amount', avg(total_amount) AS seen,
        seen BETWEEN 50 AND 400
        FROM placed GROUP BY load_day
    UNION ALL SELECT load_day, 'stg_orders', 9, 'row_count', 'N/A', count(load_date) AS seen,
        seen BETWEEN 100 AND 100000
        FROM placed GROUP BY load_day
),
dated (load_day, source_table, rule_no, rule, column_name, observed_date, holds) AS (
    SELECT load_day, 'stg_orders', 6, 'latest', 'order_date', max(order_date) AS seen, seen >= load_day
        FROM placed GROUP BY load_day
    UNION ALL SELECT load_day, 'stg_returns', 5, 'latest', 'return_date', max(return_date) AS seen, seen >= load_day
        FROM returned GROUP BY load_day
),
judged AS (
    SELECT
        load_day, source_table, rule_no, rule, column_name,
        coalesce(unexpected = 0, holds, false) AS success,
        unexpected, observed, observed_date,
        count(*) FILTER (success) OVER (PARTITION BY source_table, rule_no ORDER BY load_day) AS successes
    FROM (FROM present UNION ALL BY NAME FROM counted UNION ALL BY NAME FROM measured UNION ALL BY NAME FROM dated)
)
SELECT
    * EXCLUDE (successes),
    if(success, NULL, min(load_day) OVER (PARTITION BY source_table, rule_no, successes, success)) AS failing_since
FROM judged
