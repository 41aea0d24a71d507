WITH spans (table_name, opened, closed) AS (
    SELECT 'hub_customer', load_date, NULL FROM hub_customer
    UNION ALL SELECT 'hub_product', load_date, NULL FROM hub_product
    UNION ALL SELECT 'hub_order', load_date, NULL FROM hub_order
    UNION ALL SELECT 'lnk_order_product', load_date, NULL FROM lnk_order_product
    UNION ALL SELECT 'sat_customer_details', load_date, end_date FROM sat_customer_details
    UNION ALL SELECT 'sat_product_details', load_date, end_date FROM sat_product_details
    UNION ALL SELECT 'customer_snapshot', valid_from, valid_to FROM customer_snapshot
),
declared (table_name, cut) AS (
    SELECT
        unnest([
            'hub_customer', 'hub_product', 'hub_order', 'lnk_order_product',
            'sat_customer_details', 'sat_product_details', 'customer_snapshot'
        ]),
        TIMESTAMP '2025-03-31 23:00:00'
)
SELECT
    table_name,
    count(*) FILTER (opened <= cut) AS rows_before,
    count(*) FILTER (opened > cut) AS rows_added,
    count(*) FILTER (opened <= cut AND closed > cut) AS rows_closed,
    count(opened) AS rows_after
FROM declared LEFT JOIN spans USING (table_name)
GROUP BY table_name
