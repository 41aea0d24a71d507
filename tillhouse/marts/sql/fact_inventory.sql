SELECT
    snapshot_id,
    snapshot_date,
    warehouse_location,
    stock_level,
    if(stock_level = 0, 1, 0) AS is_out_of_stock,
    if(stock_level < 20, 1, 0) AS is_low_stock,
    if(stock_level >= 20, 1, 0) AS is_healthy_stock,
    (SELECT product_hk FROM hub_product WHERE product_bk = product_id) AS product_sk,
    (SELECT date_key FROM dim_date WHERE date_key = snapshot_date) AS date_key
FROM stock_counts
