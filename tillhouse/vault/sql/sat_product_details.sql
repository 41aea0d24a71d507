WITH changes AS (
    SELECT *
    FROM products_by_load
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff, 1, 'new') OVER (PARTITION BY product_id ORDER BY load_date)
)
SELECT
    md5(product_id::VARCHAR) AS product_hk,
    * EXCLUDE (product_id, description, ingested_at, hash_diff),
    lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) AS end_date,
    'DUMMYJSON_API' AS record_source,
    hash_diff
FROM changes
