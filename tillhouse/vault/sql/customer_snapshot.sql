WITH changes AS (
    SELECT *, [email, shipping_address, phone] AS contact
    FROM customers_by_load
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT
    * EXCLUDE (load_date, hash_diff, contact),
    md5(customer_id || '|' || load_date) AS scd_id,
    load_date AS updated_at,
    load_date AS valid_from,
    lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS valid_to
FROM changes
