WITH present (rule_no, rule, column_name, holds) AS (
    SELECT 1, 'exists', 'order_id', count(order_id) IS NOT NULL FROM stg_orders
),
counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 2, 'not_null', 'order_id', count(*) FROM stg_orders WHERE order_id IS NULL
    UNION ALL SELECT 3, 'unique', 'order_id', count(*)
        FROM (FROM stg_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 4, 'in_set', 'status', count(*)
        FROM stg_orders WHERE status NOT IN ('PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 5, 'between', 'order_date', count(*)
        FROM stg_orders WHERE order_date NOT BETWEEN '2020-01-01' AND '2025-06-30'
    UNION ALL SELECT 7, 'between', 'total_amount', count(*)
        FROM stg_orders WHERE total_amount NOT BETWEEN 0.01 AND 100000
),
measured (rule_no, rule, column_name, observed, holds) AS (
    SELECT 8, 'mean', 'total_amount', avg(total_amount) AS seen, seen BETWEEN 50 AND 400 FROM stg_orders
    UNION ALL SELECT 9, 'row_count', 'N/A', count(*)::DOUBLE AS seen, seen BETWEEN 100 AND 100000 FROM stg_orders
),
dated (rule_no, rule, column_name, observed_date, holds) AS (
    SELECT 6, 'latest', 'order_date', max(order_date) AS seen, seen >= '2025-06-30' FROM stg_orders
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, observed, observed_date
FROM (FROM present UNION ALL BY NAME FROM counted UNION ALL BY NAME FROM measured UNION ALL BY NAME FROM dated)
