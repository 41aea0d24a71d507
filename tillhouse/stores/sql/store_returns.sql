SELECT
    try_cast(fields[1] AS BIGINT) AS sr_returned_date_sk,
    try_cast(fields[2] AS BIGINT) AS sr_return_time_sk,
    try_cast(fields[3] AS BIGINT) AS sr_item_sk,
    try_cast(fields[4] AS BIGINT) AS sr_customer_sk,
    try_cast(fields[5] AS BIGINT) AS sr_cdemo_sk,
    try_cast(fields[6] AS BIGINT) AS sr_hdemo_sk,
    try_cast(fields[7] AS BIGINT) AS sr_addr_sk,
    try_cast(fields[8] AS BIGINT) AS sr_store_sk,
    try_cast(fields[9] AS BIGINT) AS sr_reason_sk,
    try_cast(fields[10] AS BIGINT) AS sr_ticket_number,
    try_cast(fields[11] AS BIGINT) AS sr_return_quantity,
    try_cast(fields[12] AS DECIMAL(7, 2)) AS sr_return_amt,
    try_cast(fields[13] AS DECIMAL(7, 2)) AS sr_return_tax,
    try_cast(fields[14] AS DECIMAL(7, 2)) AS sr_return_amt_inc_tax,
    try_cast(fields[15] AS DECIMAL(7, 2)) AS sr_fee,
    try_cast(fields[16] AS DECIMAL(7, 2)) AS sr_return_ship_cost,
    try_cast(fields[17] AS DECIMAL(7, 2)) AS sr_refunded_cash,
    try_cast(fields[18] AS DECIMAL(7, 2)) AS sr_reversed_charge,
    try_cast(fields[19] AS DECIMAL(7, 2)) AS sr_store_credit,
    try_cast(fields[20] AS DECIMAL(7, 2)) AS sr_net_loss
FROM judged_lines
WHERE table_name = 'bulk_store_returns' AND is_loaded
