WITH checked (source_table, success) AS (
    SELECT 'fact_orders', success FROM suite_fact_orders
    UNION ALL SELECT 'fact_returns', success FROM suite_fact_returns
    UNION ALL SELECT 'wide_orders', success FROM suite_wide_orders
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
