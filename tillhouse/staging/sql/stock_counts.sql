SELECT DISTINCT ON (id)
    id AS snapshot_id,
    try_cast(doc ->> '$.product_id' AS BIGINT) AS product_id,
    try_cast(doc ->> '$.stock_level' AS BIGINT) AS stock_level,
    try_cast(regexp_extract(doc ->> '$.snapshot_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS snapshot_date,
    if(json_type(doc, '$.warehouse_location') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.warehouse_location')
        AS warehouse_location
FROM feed_rows
WHERE table_name = 'raw_inventory' AND doc IS NOT NULL
ORDER BY id, ingested_at DESC
