WITH purchases AS (
    SELECT
        customer_id,
        total_amount,
        date_trunc('month', customer_first_order_date)::DATE AS cohort_month,
        date_diff('month', cohort_month, order_date)::INTEGER AS months_since
    FROM resolved_orders JOIN customer_lifetime_metrics USING (customer_id)
    WHERE order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort_month)
SELECT
    cohort_month,
    months_since,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    cohort_size,
    round(100000 * active_customers // cohort_size * 0.001, 2)::DECIMAL(20, 2) AS retention_pct
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
