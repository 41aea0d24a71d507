SELECT
    try_cast(id AS BIGINT) AS product_id,
    if(json_type(doc, '$.title') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.title') AS product_name,
    if(json_type(doc, '$.brand') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.brand') AS brand,
    if(json_type(doc, '$.category') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.category') AS category,
    try_cast(doc ->> '$.price' AS DECIMAL(10, 2)) AS price,
    try_cast(doc ->> '$.stock' AS BIGINT) AS stock_quantity,
    if(json_type(doc, '$.description') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.description') AS description,
    try_cast(doc ->> '$.rating' AS DECIMAL(3, 2)) AS rating,
    ingested_at,
    load_date
FROM feed_rows
WHERE table_name = 'raw_products' AND doc IS NOT NULL
