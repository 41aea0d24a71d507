WITH tested (model, column_name, test, severity, failures) AS (
    SELECT 'hub_customer', 'customer_hk', 'not_null', 'error', count(*) FROM hub_customer WHERE customer_hk IS NULL
    UNION ALL SELECT 'hub_customer', 'customer_bk', 'not_null', 'error', count(*)
        FROM hub_customer WHERE customer_bk IS NULL
    UNION ALL SELECT 'hub_customer', 'load_date', 'not_null', 'error', count(*)
        FROM hub_customer WHERE load_date IS NULL
    UNION ALL SELECT 'hub_customer', 'record_source', 'not_null', 'error', count(*)
        FROM hub_customer WHERE record_source IS NULL
    UNION ALL SELECT 'hub_customer', 'customer_hk', 'unique', 'error', count(customer_hk)
        FROM (SELECT customer_hk FROM hub_customer GROUP BY customer_hk HAVING count(*) > 1)
    UNION ALL SELECT 'hub_customer', 'customer_bk', 'unique', 'error', count(customer_bk)
        FROM (SELECT customer_bk FROM hub_customer GROUP BY customer_bk HAVING count(*) > 1)
    UNION ALL SELECT 'hub_product', 'product_hk', 'not_null', 'error', count(*)
        FROM hub_product WHERE product_hk IS NULL
    UNION ALL SELECT 'hub_product', 'product_bk', 'not_null', 'error', count(*)
        FROM hub_product WHERE product_bk IS NULL
    UNION ALL SELECT 'hub_product', 'load_date', 'not_null', 'error', count(*) FROM hub_product WHERE load_date IS NULL
    UNION ALL SELECT 'hub_product', 'record_source', 'not_null', 'error', count(*)
        FROM hub_product WHERE record_source IS NULL
    UNION ALL SELECT 'hub_product', 'product_hk', 'unique', 'error', count(product_hk)
        FROM (SELECT product_hk FROM hub_product GROUP BY product_hk HAVING count(*) > 1)
    UNION ALL SELECT 'hub_product', 'product_bk', 'unique', 'error', count(product_bk)
        FROM (SELECT product_bk FROM hub_product GROUP BY product_bk HAVING count(*) > 1)
    UNION ALL SELECT 'hub_order', 'order_hk', 'not_null', 'error', count(*) FROM hub_order WHERE order_hk IS NULL
    UNION ALL SELECT 'hub_order', 'order_bk', 'not_null', 'error', count(*) FROM hub_order WHERE order_bk IS NULL
    UNION ALL SELECT 'hub_order', 'load_date', 'not_null', 'error', count(*) FROM hub_order WHERE load_date IS NULL
    UNION ALL SELECT 'hub_order', 'record_source', 'not_null', 'error', count(*)
        FROM hub_order WHERE record_source IS NULL
    UNION ALL SELECT 'hub_order', 'order_hk', 'unique', 'error', count(order_hk)
        FROM (SELECT order_hk FROM hub_order GROUP BY order_hk HAVING count(*) > 1)
    UNION ALL SELECT 'hub_order', 'order_bk', 'unique', 'error', count(order_bk)
        FROM (SELECT order_bk FROM hub_order GROUP BY order_bk HAVING count(*) > 1)
    UNION ALL SELECT 'sat_product_details', 'product_hk', 'not_null', 'error', count(*)
        FROM sat_product_details WHERE product_hk IS NULL
    UNION ALL SELECT 'sat_product_details', 'hash_diff', 'not_null', 'error', count(*)
        FROM sat_product_details WHERE hash_diff IS NULL
    UNION ALL SELECT 'sat_product_details', 'load_date', 'not_null', 'error', count(*)
        FROM sat_product_details WHERE load_date IS NULL
    UNION ALL SELECT 'sat_product_details', 'price', 'accepted_range', 'error', count(*)
        FROM sat_product_details WHERE price <= 0
    UNION ALL SELECT 'sat_product_details', 'product_hk', 'relationships', 'error', count(product_hk)
        FROM sat_product_details ANTI JOIN hub_product USING (product_hk)
    UNION ALL SELECT 'sat_customer_details', 'customer_hk', 'not_null', 'error', count(*)
        FROM sat_customer_details WHERE customer_hk IS NULL
    UNION ALL SELECT 'sat_customer_details', 'hash_diff', 'not_null', 'error', count(*)
        FROM sat_customer_details WHERE hash_diff IS NULL
    UNION ALL SELECT 'sat_customer_details', 'load_date', 'not_null', 'error', count(*)
        FROM sat_customer_details WHERE load_date IS NULL
    UNION ALL SELECT 'sat_customer_details', 'email', 'not_null', 'error', count(*)
        FROM sat_customer_details WHERE email IS NULL
    UNION ALL SELECT 'sat_customer_details', 'customer_hk', 'relationships', 'error', count(customer_hk)
        FROM sat_customer_details ANTI JOIN hub_customer USING (customer_hk)
    UNION ALL SELECT 'lnk_order_product', 'order_product_hk', 'not_null', 'error', count(*)
        FROM lnk_order_product WHERE order_product_hk IS NULL
    UNION ALL SELECT 'lnk_order_product', 'order_hk', 'not_null', 'error', count(*)
        FROM lnk_order_product WHERE order_hk IS NULL
    UNION ALL SELECT 'lnk_order_product', 'product_hk', 'not_null', 'error', count(*)
        FROM lnk_order_product WHERE product_hk IS NULL
    UNION ALL SELECT 'lnk_order_product', 'load_date', 'not_null', 'error', count(*)
        FROM lnk_order_product WHERE load_date IS NULL
    UNION ALL SELECT 'lnk_order_product', 'order_product_hk', 'unique', 'error', count(order_product_hk)
        FROM (SELECT order_product_hk FROM lnk_order_product GROUP BY order_product_hk HAVING count(*) > 1)
    UNION ALL SELECT 'lnk_order_product', 'order_hk', 'relationships', 'error', count(order_hk)
        FROM lnk_order_product ANTI JOIN hub_order USING (order_hk)
    UNION ALL SELECT 'lnk_order_product', 'product_hk', 'relationships', 'error', count(product_hk)
        FROM lnk_order_product ANTI JOIN hub_product USING (product_hk)
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome
FROM tested
