WITH declared (table_name, doc_key, kind) AS (
    VALUES
        ('raw_orders', 'customer_id', 'integer'),
        ('raw_orders', 'product_id', 'integer'),
        ('raw_orders', 'order_date', 'day'),
        ('raw_orders', 'total_amount', 'amount'),
        ('raw_products', 'price', 'amount'),
        ('raw_products', 'stock', 'integer'),
        ('raw_products', 'rating', 'rating'),
        ('raw_returns', 'customer_id', 'integer'),
        ('raw_returns', 'return_date', 'day'),
        ('raw_returns', 'refund_amount', 'amount'),
        ('raw_inventory', 'product_id', 'integer'),
        ('raw_inventory', 'stock_level', 'integer'),
        ('raw_inventory', 'snapshot_date', 'day')
),
tried AS (
    SELECT
        table_name,
        doc_key,
        doc,
        doc ->> doc_key AS sent,
        CASE kind
            WHEN 'integer' THEN try_cast(sent AS BIGINT) IS NOT NULL
            WHEN 'amount' THEN try_cast(sent AS DECIMAL(10, 2)) IS NOT NULL
            WHEN 'rating' THEN try_cast(sent AS DECIMAL(3, 2)) IS NOT NULL
            WHEN 'day' THEN try_cast(regexp_extract(sent, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
        END AS fits
    FROM declared LEFT JOIN feed_rows USING (table_name)
)
SELECT
    table_name,
    doc_key,
    count(doc) - count(sent) AS absent,
    count(sent) FILTER (fits) AS converted,
    count(sent) FILTER (NOT fits) AS failed
FROM tried
GROUP BY ALL
