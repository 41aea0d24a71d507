SELECT
    order_id,
    placed.customer_id,
    order_date,
    email,
    phone,
    held.shipping_address AS customer_address,
    valid_from,
    CASE WHEN valid_from IS NOT NULL THEN valid_to IS NOT NULL END AS changed_since
FROM stg_orders AS placed
LEFT JOIN customer_snapshot AS held
    ON placed.customer_id = held.customer_id
    AND valid_from <= order_date
    AND order_date < coalesce(valid_to, 'infinity')
