WITH changes AS (
    SELECT *
    FROM customers_by_load
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT
    md5(customer_id::VARCHAR) AS customer_hk,
    * EXCLUDE (customer_id, ingested_at, hash_diff),
    lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS end_date,
    'DUMMYJSON_API' AS record_source,
    hash_diff
FROM changes
