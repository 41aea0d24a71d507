WITH counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 1, 'not_null', 'return_id', count(*) FROM fact_returns WHERE return_id IS NULL
    UNION ALL SELECT 2, 'unique', 'return_id', count(*)
        FROM (FROM fact_returns QUALIFY count(return_id) OVER (PARTITION BY return_id) > 1)
    UNION ALL SELECT 3, 'not_null', 'customer_sk', count(*) FROM fact_returns WHERE customer_sk IS NULL
    UNION ALL SELECT 4, 'in_set', 'return_reason', count(*)
        FROM fact_returns WHERE return_reason NOT IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND')
    UNION ALL SELECT 5, 'between', 'refund_amount', count(*)
        FROM fact_returns WHERE refund_amount NOT BETWEEN 0.01 AND 100000
    UNION ALL SELECT 6, 'between', 'refund_amount', count(*)
        FROM fact_returns WHERE refund_amount NOT BETWEEN 0.01 AND 500
    UNION ALL SELECT 8, 'contains_set', 'return_reason', 4 - count(DISTINCT return_reason)
        FROM fact_returns WHERE return_reason IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND')
),
dated (rule_no, rule, column_name, observed_date, holds) AS (
    SELECT 7, 'latest', 'return_date', max(return_date) AS seen, seen >= '2025-06-30' FROM fact_returns
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, NULL::DOUBLE AS observed, observed_date
FROM (FROM counted UNION ALL BY NAME FROM dated)
