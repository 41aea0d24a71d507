SELECT
    order_id,
    total_amount,
    count(*) AS return_count,
    sum(refund_amount)::DECIMAL(20, 2) AS refund_total,
    (refund_total > total_amount) IS TRUE AS over_refunded,
    bool_or(return_date < order_date) IS TRUE AS returned_before_order,
    bool_or(stg_returns.customer_id <> stg_orders.customer_id) IS TRUE AS other_customer
FROM stg_orders JOIN stg_returns USING (order_id)
GROUP BY order_id, total_amount
HAVING over_refunded OR returned_before_order OR other_customer
