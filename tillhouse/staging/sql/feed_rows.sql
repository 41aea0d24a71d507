-- All rows of the five feeds. doc is null unless the text is a JSON object.
SELECT
    *,
    CASE WHEN json_valid(raw_data) AND regexp_matches(raw_data, '^\s*\{') THEN raw_data END AS doc,
    ingested_at::DATE + (ingested_at::TIME > TIME '23:00:00')::INTEGER + TIME '23:00:00' AS load_date
FROM (
    SELECT 'raw_customers' AS table_name, customer_id::VARCHAR AS id, raw_data, ingested_at FROM raw_customers
    UNION ALL SELECT 'raw_products', product_id::VARCHAR, raw_data, ingested_at FROM raw_products
    UNION ALL SELECT 'raw_orders', order_id, raw_data, ingested_at FROM raw_orders
    UNION ALL SELECT 'raw_returns', return_id, raw_data, ingested_at FROM raw_returns
    UNION ALL SELECT 'raw_inventory', snapshot_id, raw_data, ingested_at FROM raw_inventory
)
