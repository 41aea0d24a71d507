SELECT
    dim_date.*,
    count(order_id) AS order_count,
    count(*) FILTER (is_returned = 1) AS returned_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM dim_date LEFT JOIN resolved_orders ON date_key = order_date
GROUP BY ALL
