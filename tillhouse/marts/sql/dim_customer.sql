SELECT
    customer_hk,
    customer_hk AS customer_sk,
    customer_bk AS customer_id,
    details.* EXCLUDE (customer_hk, load_date, end_date, record_source, hash_diff),
    details.load_date AS effective_from
FROM hub_customer JOIN sat_customer_details AS details USING (customer_hk)
WHERE end_date IS NULL
