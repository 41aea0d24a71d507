SELECT DISTINCT ON (product_sk)
    product_sk,
    snapshot_id,
    snapshot_date,
    stock_level AS latest_stock_level,
    warehouse_location AS primary_warehouse,
    is_out_of_stock,
    is_low_stock
FROM fact_inventory
WHERE product_sk IS NOT NULL
ORDER BY product_sk, snapshot_date DESC NULLS FIRST, snapshot_id DESC
