WITH present (rule_no, rule, column_name, holds) AS (
    SELECT 1, 'exists', 'product_id', count(product_id) IS NOT NULL FROM stg_products
),
counted (rule_no, rule, column_name, unexpected) AS (
    SELECT 2, 'not_null', 'product_id', count(*) FROM stg_products WHERE product_id IS NULL
    UNION ALL SELECT 3, 'unique', 'product_id', count(*)
        FROM (FROM stg_products QUALIFY count(product_id) OVER (PARTITION BY product_id) > 1)
    UNION ALL SELECT 4, 'not_null', 'product_name', count(*) FROM stg_products WHERE product_name IS NULL
    UNION ALL SELECT 5, 'between', 'price', count(*) FROM stg_products WHERE price NOT BETWEEN 0 AND 100000
    UNION ALL SELECT 8, 'between', 'rating', count(*) FROM stg_products WHERE rating NOT BETWEEN 0 AND 5
    UNION ALL SELECT 9, 'between', 'stock_quantity', count(*)
        FROM stg_products WHERE stock_quantity NOT BETWEEN 0 AND 100000
),
measured (rule_no, rule, column_name, observed, holds) AS (
    SELECT 6, 'row_count', 'N/A', count(*)::DOUBLE AS seen, seen BETWEEN 1 AND 100000 FROM stg_products
    UNION ALL SELECT 7, 'mean', 'price', avg(price) AS seen, seen BETWEEN 5 AND 2000 FROM stg_products
)
SELECT
    rule_no, rule, column_name,
    coalesce(unexpected = 0, holds, false) AS success,
    unexpected, observed, NULL::DATE AS observed_date
FROM (FROM present UNION ALL BY NAME FROM counted UNION ALL BY NAME FROM measured)
