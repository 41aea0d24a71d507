-- The true numbers that the sketches of buyers estimate.
WITH purchases AS (
    SELECT
        category,
        customer_id,
        date_trunc('month', order_date)::DATE AS order_month,
        order_month = min(order_month) OVER (PARTITION BY category, customer_id) AS is_first_month
    FROM stg_orders LEFT JOIN dim_product USING (product_id)
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT
    category,
    order_month,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS month_buyers,
    (sum(count(DISTINCT customer_id) FILTER (is_first_month)) OVER so_far)::BIGINT AS buyers_to_date
FROM purchases
GROUP BY category, order_month
WINDOW so_far AS (PARTITION BY category ORDER BY order_month)
