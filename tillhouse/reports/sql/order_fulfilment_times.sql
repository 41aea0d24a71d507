SELECT
    order_id,
    min(ingested_at) FILTER (status = 'PENDING') AS pending_at,
    min(ingested_at) FILTER (status = 'SHIPPED') AS shipped_at,
    min(ingested_at) FILTER (status = 'DELIVERED') AS delivered_at,
    min(ingested_at) FILTER (status = 'CANCELLED') AS cancelled_at,
    date_sub('hour', pending_at, shipped_at) AS hours_to_ship,
    date_sub('hour', shipped_at, delivered_at) AS hours_to_deliver
FROM order_versions
GROUP BY order_id
