WITH counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 1, 'not_null', 'return_id', count(*) FROM stg_returns WHERE return_id IS NULL
    UNION ALL SELECT 2, 'in_set', 'return_reason', count(*)
        FROM stg_returns WHERE return_reason NOT IN ('WRONG_SIZE', 'DAMAGED', 'NOT_AS_DESCRIBED', 'CHANGED_MIND')
    UNION ALL SELECT 3, 'between', 'return_date', count(*)
        FROM stg_returns WHERE return_date NOT BETWEEN '2020-01-01' AND '2025-06-30'
    UNION ALL SELECT 4, 'between', 'refund_amount', count(*)
        FROM stg_returns WHERE refund_amount NOT BETWEEN 0.01 AND 100000
),
dated (rule_no, rule, column_name, observed_date, holds) AS (
    SELECT 5, 'latest', 'return_date', max(return_date) AS seen, seen >= '2025-06-30' FROM stg_returns
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, NULL::DOUBLE AS observed, observed_date
FROM (FROM counted UNION ALL BY NAME FROM dated)
