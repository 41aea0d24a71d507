-- Growth is worked out in whole cents, which keeps its rounding exact.
WITH months AS (
    SELECT
        category,
        "year" AS order_year,
        "month" AS order_month,
        sum((100 * total_amount)::BIGINT) AS cents,
        lag(cents) OVER (PARTITION BY category ORDER BY min(date_key)) AS cents_before
    FROM stg_orders JOIN dim_product USING (product_id) JOIN dim_date ON order_date = date_key
    WHERE category IS NOT NULL
    GROUP BY category, "year", "month"
)
SELECT
    category,
    order_year,
    order_month,
    (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS category_monthly_revenue,
    (cents_before::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS category_prev_month_revenue,
    round((100000 * (cents - cents_before) // nullif(cents_before, 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(20, 2)
        AS category_mom_revenue_growth_pct
FROM months
