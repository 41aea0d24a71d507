SELECT
    product_hk,
    product_bk AS product_id,
    details.* EXCLUDE (product_hk, load_date, end_date, record_source, hash_diff),
    details.load_date AS effective_from
FROM hub_product JOIN sat_product_details AS details USING (product_hk)
WHERE end_date IS NULL
