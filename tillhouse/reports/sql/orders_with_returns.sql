SELECT
    order_id,
    return_id,
    order_date,
    status,
    total_amount,
    return_date,
    return_reason,
    refund_amount,
    (return_id IS NOT NULL)::INTEGER AS is_returned,
    count(return_id) OVER (PARTITION BY order_id) AS return_count
FROM stg_orders LEFT JOIN stg_returns USING (order_id)
