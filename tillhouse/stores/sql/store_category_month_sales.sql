WITH placed AS (
    SELECT
        *,
        (SELECT min(i_category) FROM store_items WHERE i_item_sk = ss_item_sk) AS category,
        (SELECT date_trunc('month', min(d_date))::DATE FROM store_dates WHERE d_date_sk = ss_sold_date_sk)
            AS sales_month
    FROM store_sales
)
SELECT
    category,
    sales_month,
    count(*) AS line_count,
    count(DISTINCT ss_ticket_number) AS ticket_count,
    try_cast(sum(ss_quantity) AS BIGINT) AS quantity,
    sum(ss_net_paid)::DECIMAL(20, 2) AS net_paid,
    sum(ss_net_profit)::DECIMAL(20, 2) AS net_profit
FROM placed
GROUP BY ALL
