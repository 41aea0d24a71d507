WITH counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 1, 'not_null', 'order_id', count(*) FROM wide_orders WHERE order_id IS NULL
    UNION ALL SELECT 2, 'unique', 'order_id', count(*)
        FROM (FROM wide_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 3, 'not_null', 'customer_id', count(*) FROM wide_orders WHERE customer_id IS NULL
    UNION ALL SELECT 4, 'not_null', 'product_id', count(*) FROM wide_orders WHERE product_id IS NULL
    UNION ALL SELECT 5, 'not_null', 'first_name', count(*) FROM wide_orders WHERE first_name IS NULL
    UNION ALL SELECT 6, 'not_null', 'product_name', count(*) FROM wide_orders WHERE product_name IS NULL
    UNION ALL SELECT 7, 'not_null', 'customer_lifetime_value', count(*)
        FROM wide_orders WHERE customer_lifetime_value IS NULL
    UNION ALL SELECT 8, 'not_null', 'customer_total_orders', count(*)
        FROM wide_orders WHERE customer_total_orders IS NULL
    UNION ALL SELECT 9, 'not_null', 'product_revenue_rank', count(*) FROM wide_orders WHERE product_revenue_rank IS NULL
    UNION ALL SELECT 10, 'not_null', 'customer_segment', count(*) FROM wide_orders WHERE customer_segment IS NULL
    UNION ALL SELECT 11, 'in_set', 'customer_segment', count(*) FROM wide_orders WHERE customer_segment
        NOT IN ('Champions', 'Loyal Customers', 'Recent Customers', 'Big Spenders', 'At Risk', 'Occasional Buyers')
    UNION ALL SELECT 12, 'in_set', 'order_value_tier', count(*)
        FROM wide_orders WHERE order_value_tier NOT IN ('High Value', 'Mid Value', 'Low Value')
    UNION ALL SELECT 13, 'in_set', 'product_performance_tier', count(*)
        FROM wide_orders WHERE product_performance_tier NOT IN ('Category Leader', 'Top 3', 'Top 10', 'Standard')
    UNION ALL SELECT 14, 'between', 'customer_frequency_quartile', count(*)
        FROM wide_orders WHERE customer_frequency_quartile NOT BETWEEN 1 AND 4
    UNION ALL SELECT 15, 'between', 'customer_monetary_quartile', count(*)
        FROM wide_orders WHERE customer_monetary_quartile NOT BETWEEN 1 AND 4
    UNION ALL SELECT 16, 'between', 'customer_lifetime_value', count(*)
        FROM wide_orders WHERE customer_lifetime_value NOT BETWEEN 0.01 AND 10000000
    UNION ALL SELECT 17, 'between', 'product_category_revenue_share_pct', count(*)
        FROM wide_orders WHERE product_category_revenue_share_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 18, 'between', 'product_return_rate_pct', count(*)
        FROM wide_orders WHERE product_return_rate_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 20, 'contains_set', 'order_value_tier', 3 - count(DISTINCT order_value_tier)
        FROM wide_orders WHERE order_value_tier IN ('High Value', 'Mid Value', 'Low Value')
),
dated (rule_no, rule, column_name, observed_date, holds) AS (
    SELECT 19, 'latest', 'order_date', max(order_date) AS seen, seen >= '2025-06-30' FROM wide_orders
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, NULL::DOUBLE AS observed, observed_date
FROM (FROM counted UNION ALL BY NAME FROM dated)
