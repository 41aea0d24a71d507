WITH first_load AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customers_by_load
    WHERE load_date <= TIMESTAMP '2025-03-31 23:00:00'
    ORDER BY customer_id, load_date DESC
),
second_load AS (
    SELECT DISTINCT ON (customer_id) * FROM customers_by_load ORDER BY customer_id, load_date DESC
),
merged AS (
    SELECT * REPLACE (TIMESTAMP '2025-03-31 23:00:00' AS load_date), 'unchanged' AS merge_action
    FROM first_load SEMI JOIN second_load USING (customer_id, hash_diff)
    UNION ALL
    SELECT
        * REPLACE (TIMESTAMP '2025-06-30 23:00:00' AS load_date),
        if(customer_id IN (SELECT customer_id FROM first_load), 'updated', 'inserted')
    FROM second_load ANTI JOIN first_load USING (customer_id, hash_diff)
)
SELECT md5(customer_id::VARCHAR) AS customer_hk, * EXCLUDE (customer_id, ingested_at)
FROM merged
