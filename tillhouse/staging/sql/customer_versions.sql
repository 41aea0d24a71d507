SELECT
    try_cast(id AS BIGINT) AS customer_id,
    if(json_type(doc, '$.firstName') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.firstName') AS first_name,
    if(json_type(doc, '$.lastName') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.lastName') AS last_name,
    if(json_type(doc, '$.email') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.email') AS email,
    if(json_type(doc, '$.phone') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.phone') AS phone,
    if(json_type(doc, '$.address.address') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.address.address')
        AS shipping_address,
    if(json_type(doc, '$.address.city') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.address.city') AS city,
    if(json_type(doc, '$.address.state') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.address.state') AS state,
    if(json_type(doc, '$.address.country') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.address.country') AS country,
    ingested_at,
    load_date
FROM feed_rows
WHERE table_name = 'raw_customers' AND doc IS NOT NULL
