WITH counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 1, 'not_null', 'order_id', count(*) FROM fact_orders WHERE order_id IS NULL
    UNION ALL SELECT 2, 'unique', 'order_id', count(*)
        FROM (FROM fact_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 3, 'not_null', 'customer_sk', count(*) FROM fact_orders WHERE customer_sk IS NULL
    UNION ALL SELECT 4, 'not_null', 'product_sk', count(*) FROM fact_orders WHERE product_sk IS NULL
    UNION ALL SELECT 5, 'contains_set', 'status', 4 - count(DISTINCT status)
        FROM fact_orders WHERE status IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 8, 'between', 'total_amount', count(*)
        FROM fact_orders WHERE total_amount NOT BETWEEN 0.01 AND 100000
    UNION ALL SELECT 11, 'between', 'is_returned', count(*) FROM fact_orders WHERE is_returned NOT BETWEEN 0 AND 1
),
measured (rule_no, rule, column_name, observed, holds) AS (
    SELECT 6, 'mean', 'total_amount', avg(total_amount) AS seen, seen BETWEEN 50 AND 400 FROM fact_orders
    UNION ALL SELECT 7, 'stdev', 'total_amount', stddev_samp(total_amount) AS seen,
        seen BETWEEN 10 AND 300 FROM fact_orders
    UNION ALL SELECT 12, 'row_count', 'N/A', count(*)::DOUBLE AS seen, seen BETWEEN 100 AND 10000000 FROM fact_orders
),
dated (rule_no, rule, column_name, observed_date, holds) AS (
    SELECT 9, 'latest', 'order_date', max(order_date) AS seen, seen >= '2025-06-30' FROM fact_orders
    UNION ALL SELECT 10, 'earliest', 'order_date', min(order_date) AS seen,
        seen BETWEEN '2020-01-01' AND '2024-12-30' FROM fact_orders
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, observed, observed_date
FROM (FROM counted UNION ALL BY NAME FROM measured UNION ALL BY NAME FROM dated)
