WITH cut AS (SELECT TIMESTAMP '2025-03-31 23:00:00' AS instant),
orders_then AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_versions
    WHERE ingested_at <= (FROM cut)
    ORDER BY order_id, ingested_at DESC
),
returns_then AS (
    SELECT DISTINCT ON (return_id) *
    FROM return_versions
    WHERE ingested_at <= (FROM cut)
    ORDER BY return_id, ingested_at DESC
),
first_build AS (
    SELECT
        order_id,
        order_date,
        total_amount,
        status,
        (SELECT customer_hk FROM hub_customer WHERE customer_bk = customer_id AND load_date <= (FROM cut)),
        (SELECT product_hk FROM hub_product WHERE product_bk = product_id AND load_date <= (FROM cut)),
        (EXISTS (FROM returns_then WHERE returns_then.order_id = orders_then.order_id))::INTEGER
    FROM orders_then
),
unchanged AS (SELECT * EXCLUDE (date_key, revenue) FROM fact_orders INTERSECT SELECT * FROM first_build)
SELECT
    *,
    CASE
        WHEN order_id IN (SELECT order_id FROM unchanged) THEN 'unchanged'
        WHEN order_id IN (SELECT order_id FROM first_build) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM fact_orders
