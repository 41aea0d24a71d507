SELECT
    return_id,
    order_id,
    return_date,
    return_reason,
    refund_amount,
    (SELECT customer_hk FROM hub_customer WHERE customer_bk = stg_returns.customer_id) AS customer_sk,
    (SELECT product_hk FROM hub_product WHERE product_bk = product_id) AS product_sk,
    (SELECT date_key FROM dim_date WHERE date_key = return_date) AS date_key,
    if(return_reason = 'DAMAGED', 1, 0) AS is_damaged_return,
    if(return_reason = 'WRONG_SIZE', 1, 0) AS is_wrong_size,
    if(return_reason = 'NOT_AS_DESCRIBED', 1, 0) AS is_not_as_described,
    if(return_reason = 'CHANGED_MIND', 1, 0) AS is_changed_mind
FROM stg_returns LEFT JOIN stg_orders USING (order_id)
