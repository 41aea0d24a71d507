SELECT *
FROM (VALUES
    ('staging', 'stg_customers', (SELECT count(*) FROM stg_customers)),
    ('staging', 'stg_products', (SELECT count(*) FROM stg_products)),
    ('staging', 'stg_orders', (SELECT count(*) FROM stg_orders)),
    ('staging', 'stg_returns', (SELECT count(*) FROM stg_returns)),
    ('staging', 'quarantine_log', (SELECT count(*) FROM rule_results WHERE NOT success)),
    ('vault', 'hub_customer', (SELECT count(*) FROM hub_customer)),
    ('vault', 'hub_product', (SELECT count(*) FROM hub_product)),
    ('vault', 'hub_order', (SELECT count(*) FROM hub_order)),
    ('vault', 'lnk_order_product', (SELECT count(*) FROM lnk_order_product)),
    ('vault', 'sat_customer_details', (SELECT count(*) FROM sat_customer_details)),
    ('vault', 'sat_product_details', (SELECT count(*) FROM sat_product_details)),
    ('marts', 'customer_snapshot', (SELECT count(*) FROM customer_snapshot)),
    ('marts', 'dim_customer', (SELECT count(*) FROM dim_customer)),
    ('marts', 'dim_product', (SELECT count(*) FROM dim_product)),
    ('marts', 'dim_date', (SELECT count(*) FROM dim_date)),
    ('marts', 'fact_orders', (SELECT count(*) FROM fact_orders)),
    ('marts', 'fact_returns', (SELECT count(*) FROM fact_returns)),
    ('marts', 'fact_inventory', (SELECT count(*) FROM fact_inventory)),
    ('marts', 'wide_orders', (SELECT count(*) FROM wide_orders))
) AS counts (layer, table_name, row_count)
