SELECT
    id AS order_id,
    try_cast(doc ->> '$.customer_id' AS BIGINT) AS customer_id,
    try_cast(doc ->> '$.product_id' AS BIGINT) AS product_id,
    if(json_type(doc, '$.status') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.status') AS status,
    if(json_type(doc, '$.shipping_address') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.shipping_address')
        AS shipping_address,
    try_cast(regexp_extract(doc ->> '$.order_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
    try_cast(doc ->> '$.total_amount' AS DECIMAL(10, 2)) AS total_amount,
    ingested_at,
    load_date
FROM feed_rows
WHERE table_name = 'raw_orders' AND doc IS NOT NULL
