SELECT
    id AS return_id,
    if(json_type(doc, '$.order_id') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.order_id') AS order_id,
    try_cast(doc ->> '$.customer_id' AS BIGINT) AS customer_id,
    if(json_type(doc, '$.reason') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.reason') AS return_reason,
    try_cast(regexp_extract(doc ->> '$.return_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS return_date,
    try_cast(doc ->> '$.refund_amount' AS DECIMAL(10, 2)) AS refund_amount,
    ingested_at,
    load_date
FROM feed_rows
WHERE table_name = 'raw_returns' AND doc IS NOT NULL
