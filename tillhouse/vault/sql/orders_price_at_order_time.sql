SELECT
    order_id,
    product_id,
    order_date,
    total_amount,
    held.price AS price_then,
    held.stock_quantity AS stock_then,
    today.price AS price_now,
    (today.price - held.price)::DECIMAL(20, 2) AS price_change
FROM stg_orders
LEFT JOIN sat_product_details AS held
    ON md5(product_id::VARCHAR) = held.product_hk
    AND held.load_date <= order_date
    AND order_date < coalesce(held.end_date, 'infinity')
LEFT JOIN sat_product_details AS today ON md5(product_id::VARCHAR) = today.product_hk AND today.end_date IS NULL
