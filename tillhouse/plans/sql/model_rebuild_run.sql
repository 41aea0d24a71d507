WITH old_customers AS (SELECT customer_bk FROM hub_customer WHERE load_date <= '2025-03-31 23:00'),
old_products AS (SELECT product_bk FROM hub_product WHERE load_date <= '2025-03-31 23:00'),
old_orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_versions WHERE load_date <= '2025-03-31 23:00' ORDER BY ingested_at DESC
),
old_returns AS (
    SELECT DISTINCT ON (return_id) * FROM return_versions WHERE load_date <= '2025-03-31 23:00'
    ORDER BY ingested_at DESC
),
-- Each state of a table, and the requests after which it is found.
states (table_name, requests, row_count, no_customer, no_product) AS (
    SELECT unnest(['hub_customer', 'dim_customer']), [1, 2], count(*), NULL::BIGINT, NULL::BIGINT FROM old_customers
    UNION ALL SELECT unnest(['hub_customer', 'dim_customer']), [3], count(*), NULL, NULL FROM hub_customer
    UNION ALL SELECT 'sat_customer_details', [1, 2], count(*), NULL, NULL
        FROM sat_customer_details WHERE load_date <= '2025-03-31 23:00'
    UNION ALL SELECT 'sat_customer_details', [3], count(*), NULL, NULL FROM sat_customer_details
    UNION ALL SELECT 'dim_product', [1, 2, 3], count(*), NULL, NULL FROM old_products
    UNION ALL SELECT 'fact_inventory', [1, 2, 3], count(*), NULL, count(*) - count(product_bk)
        FROM stock_counts LEFT JOIN old_products ON product_id = product_bk
    UNION ALL SELECT 'fact_returns', [1, 2, 3], count(*), count(*) - count(customer_bk), count(*) - count(product_bk)
        FROM old_returns LEFT JOIN old_orders USING (order_id)
        LEFT JOIN old_customers ON old_returns.customer_id = customer_bk
        LEFT JOIN old_products ON product_id = product_bk
    UNION ALL SELECT unnest(['fact_orders', 'wide_orders']), unnest([[1], [1, 2]]),
        count(*), count(*) - count(customer_bk), count(*) - count(product_bk)
        FROM old_orders LEFT JOIN old_customers ON customer_id = customer_bk
        LEFT JOIN old_products ON product_id = product_bk
    UNION ALL SELECT 'fact_orders', [2], count(*), count(*) - count(customer_bk), count(*) - count(product_bk)
        FROM stg_orders LEFT JOIN old_customers ON customer_id = customer_bk
        LEFT JOIN old_products ON product_id = product_bk
    UNION ALL SELECT unnest(['fact_orders', 'wide_orders']), [3],
        count(*), count(*) - count(customer_bk), count(*) - count(product_bk)
        FROM stg_orders LEFT JOIN hub_customer ON customer_id = customer_bk
        LEFT JOIN old_products ON product_id = product_bk
)
SELECT
    request_no,
    table_name,
    list_contains([
        ['fact_inventory'],
        ['fact_orders'],
        ['wide_orders', 'fact_orders', 'dim_customer', 'sat_customer_details', 'hub_customer']
    ][request_no], table_name) AS rebuilt,
    row_count, no_customer, no_product
FROM (SELECT *, unnest(requests) AS request_no FROM states)
