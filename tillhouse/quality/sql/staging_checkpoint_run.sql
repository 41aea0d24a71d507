WITH checked (source_table, success) AS (
    SELECT 'stg_products', success FROM suite_stg_products
    UNION ALL SELECT 'stg_customers', success FROM suite_stg_customers
    UNION ALL SELECT 'stg_orders', success FROM suite_stg_orders
    UNION ALL SELECT 'stg_returns', success FROM suite_stg_returns
)
SELECT
    source_table,
    count(*) AS rule_count,
    count(*) FILTER (NOT success) AS failed_rules,
    failed_rules AS quarantined_rows,
    failed_rules = 0 AS suite_success,
    (SELECT bool_and(success) FROM checked) AS checkpoint_success
FROM checked
GROUP BY source_table
