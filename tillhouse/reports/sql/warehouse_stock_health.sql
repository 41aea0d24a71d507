SELECT
    warehouse_location,
    date_trunc('month', snapshot_date)::DATE AS stock_month,
    count(*) AS snapshot_count,
    count(DISTINCT product_sk) AS product_count,
    count(*) FILTER (stock_level = 0) AS out_of_stock,
    count(*) FILTER (stock_level < 20) AS low_stock,
    count(*) FILTER (stock_level >= 20) AS healthy_stock,
    avg(stock_level) AS avg_stock_level
FROM fact_inventory
GROUP BY ALL
