SELECT
    try_cast(fields[1] AS BIGINT) AS ss_sold_date_sk,
    try_cast(fields[2] AS BIGINT) AS ss_sold_time_sk,
    try_cast(fields[3] AS BIGINT) AS ss_item_sk,
    try_cast(fields[4] AS BIGINT) AS ss_customer_sk,
    try_cast(fields[5] AS BIGINT) AS ss_cdemo_sk,
    try_cast(fields[6] AS BIGINT) AS ss_hdemo_sk,
    try_cast(fields[7] AS BIGINT) AS ss_addr_sk,
    try_cast(fields[8] AS BIGINT) AS ss_store_sk,
    try_cast(fields[9] AS BIGINT) AS ss_promo_sk,
    try_cast(fields[10] AS BIGINT) AS ss_ticket_number,
    try_cast(fields[11] AS BIGINT) AS ss_quantity,
    try_cast(fields[12] AS DECIMAL(7, 2)) AS ss_wholesale_cost,
    try_cast(fields[13] AS DECIMAL(7, 2)) AS ss_list_price,
    try_cast(fields[14] AS DECIMAL(7, 2)) AS ss_sales_price,
    try_cast(fields[15] AS DECIMAL(7, 2)) AS ss_ext_discount_amt,
    try_cast(fields[16] AS DECIMAL(7, 2)) AS ss_ext_sales_price,
    try_cast(fields[17] AS DECIMAL(7, 2)) AS ss_ext_wholesale_cost,
    try_cast(fields[18] AS DECIMAL(7, 2)) AS ss_ext_list_price,
    try_cast(fields[19] AS DECIMAL(7, 2)) AS ss_ext_tax,
    try_cast(fields[20] AS DECIMAL(7, 2)) AS ss_coupon_amt,
    try_cast(fields[21] AS DECIMAL(7, 2)) AS ss_net_paid,
    try_cast(fields[22] AS DECIMAL(7, 2)) AS ss_net_paid_inc_tax,
    try_cast(fields[23] AS DECIMAL(7, 2)) AS ss_net_profit
FROM judged_lines
WHERE table_name = 'bulk_store_sales' AND is_loaded
