WITH counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 1, 'not_null', 'customer_id', count(*) FROM stg_customers WHERE customer_id IS NULL
    UNION ALL SELECT 2, 'unique', 'customer_id', count(*)
        FROM (FROM stg_customers QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1)
    UNION ALL SELECT 3, 'regex', 'email', count(*)
        FROM stg_customers WHERE NOT regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
    UNION ALL SELECT 5, 'unique', 'email', count(*)
        FROM (FROM stg_customers QUALIFY count(email) OVER (PARTITION BY email) > 1)
),
measured (rule_no, rule, column_name, observed, holds) AS (
    SELECT 4, 'row_count', 'N/A', count(*)::DOUBLE AS seen, seen = 100 FROM stg_customers
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, observed, NULL::DATE AS observed_date
FROM (FROM counted UNION ALL BY NAME FROM measured)
