SELECT
    category,
    year(date_key)::INTEGER AS return_year,
    quarter(date_key)::INTEGER AS return_quarter,
    count(*) AS return_count,
    count(*) FILTER (return_reason = 'DAMAGED') AS damaged,
    count(*) FILTER (return_reason = 'WRONG_SIZE') AS wrong_size,
    count(*) FILTER (return_reason = 'NOT_AS_DESCRIBED') AS not_as_described,
    count(*) FILTER (return_reason = 'CHANGED_MIND') AS changed_mind,
    count(*) FILTER (is_damaged_return + is_wrong_size + is_not_as_described + is_changed_mind = 0) AS other_reason,
    sum(refund_amount)::DECIMAL(20, 2) AS refund_total
FROM fact_returns LEFT JOIN dim_product ON product_sk = product_hk
GROUP BY ALL
