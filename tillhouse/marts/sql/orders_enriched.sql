WITH last_returns AS (
    SELECT DISTINCT ON (order_id) order_id, return_date, return_reason, refund_amount
    FROM stg_returns
    ORDER BY order_id, return_date DESC NULLS FIRST, return_id DESC
)
SELECT
    order_id, customer_id, product_id, order_date, status, total_amount, price AS unit_price, is_returned,
    last_returns.* EXCLUDE (order_id),
    first_name, last_name, email, city, state, country,
    product_name, brand, category, rating AS product_rating,
    "year" AS order_year, "month" AS order_month, month_name AS order_month_name, "quarter" AS order_quarter,
    day_name AS order_day_name, is_weekend AS is_weekend_order,
    inventory_latest.* EXCLUDE (product_sk, snapshot_id, snapshot_date),
    if(total_amount >= 400, 'High Value', if(total_amount >= 150, 'Mid Value', 'Low Value')) AS order_value_tier
FROM fact_orders
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product ON product_sk = product_hk
LEFT JOIN dim_date USING (date_key)
LEFT JOIN inventory_latest USING (product_sk)
LEFT JOIN last_returns USING (order_id)
