WITH first_load AS (
    SELECT DISTINCT ON (product_id) *
    FROM products_by_load
    WHERE load_date <= TIMESTAMP '2025-03-31 23:00:00'
    ORDER BY product_id, load_date DESC
),
second_load AS (
    SELECT DISTINCT ON (product_id) * FROM products_by_load ORDER BY product_id, load_date DESC
),
same_hash AS (SELECT product_id, hash_diff FROM first_load INTERSECT SELECT product_id, hash_diff FROM second_load),
merged AS (
    SELECT * REPLACE (TIMESTAMP '2025-03-31 23:00:00' AS load_date), 'unchanged' AS merge_action
    FROM first_load SEMI JOIN same_hash USING (product_id)
    UNION ALL
    SELECT
        * REPLACE (TIMESTAMP '2025-06-30 23:00:00' AS load_date),
        if(product_id IN (SELECT product_id FROM first_load), 'updated', 'inserted')
    FROM second_load ANTI JOIN same_hash USING (product_id)
)
SELECT md5(product_id::VARCHAR) AS product_hk, * EXCLUDE (product_id, description, ingested_at)
FROM merged
