-- The results of all seven suites.
SELECT 'stg_products' AS source_table, * FROM suite_stg_products
UNION ALL SELECT 'stg_customers', * FROM suite_stg_customers
UNION ALL SELECT 'stg_orders', * FROM suite_stg_orders
UNION ALL SELECT 'stg_returns', * FROM suite_stg_returns
UNION ALL SELECT 'fact_orders', * FROM suite_fact_orders
UNION ALL SELECT 'fact_returns', * FROM suite_fact_returns
UNION ALL SELECT 'wide_orders', * FROM suite_wide_orders
