WITH loaded AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, hash_diff, load_date FROM customers_by_load
    UNION ALL
    SELECT 'product', product_id, hash_diff, load_date FROM products_by_load
),
incoming AS (SELECT DISTINCT ON (entity, entity_id) * FROM loaded ORDER BY entity, entity_id, load_date DESC),
kept AS (
    SELECT DISTINCT ON (entity, entity_id) *
    FROM loaded
    WHERE load_date <= TIMESTAMP '2025-03-31 23:00:00'
    ORDER BY entity, entity_id, load_date DESC
),
judged AS (
    SELECT
        incoming.entity,
        incoming.entity_id,
        incoming.hash_diff,
        own.load_date IS NULL OR own.hash_diff IS DISTINCT FROM incoming.hash_diff AS is_changed,
        CASE incoming.entity
            WHEN 'customer' THEN incoming.hash_diff NOT IN (SELECT hash_diff FROM kept WHERE entity = 'customer')
            WHEN 'product' THEN incoming.hash_diff NOT IN (SELECT hash_diff FROM kept WHERE entity = 'product')
        END AS hash_unseen
    FROM incoming LEFT JOIN kept AS own USING (entity, entity_id)
)
SELECT *, is_changed AND hash_unseen IS NOT TRUE AS is_lost
FROM judged
