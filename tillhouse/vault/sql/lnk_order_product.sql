-- A pair can first hold at the load of one of the order's documents or at the product's first load.
-- It is added at the earliest of those at which the order, as then staged, names the product.
WITH chances AS (
    SELECT DISTINCT order_id, product_id, product_hk, greatest(sent.load_date, hub.load_date) AS chance
    FROM order_versions AS sent JOIN hub_product AS hub ON product_id = product_bk
),
pairs AS (
    SELECT md5(chances.order_id) AS order_hk, product_hk, min(chance) AS load_date
    FROM chances
    ASOF JOIN order_versions AS staged ON chances.order_id = staged.order_id AND chance >= staged.ingested_at
    WHERE staged.product_id = chances.product_id
    GROUP BY ALL
)
SELECT md5(order_hk || product_hk) AS order_product_hk, *, 'ORDERS_API' AS record_source
FROM pairs
