SELECT
    order_id,
    order_date,
    total_amount,
    status,
    (SELECT customer_hk FROM hub_customer WHERE customer_bk = customer_id) AS customer_sk,
    (SELECT product_hk FROM hub_product WHERE product_bk = product_id) AS product_sk,
    (SELECT date_key FROM dim_date WHERE date_key = order_date) AS date_key,
    total_amount AS revenue,
    (EXISTS (FROM stg_returns WHERE stg_returns.order_id = stg_orders.order_id))::INTEGER AS is_returned
FROM stg_orders
