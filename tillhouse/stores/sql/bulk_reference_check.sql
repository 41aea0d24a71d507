WITH children (child_column, parent_column, child_key, has_parent) AS (
    SELECT 'ss_sold_date_sk', 'd_date_sk', ss_sold_date_sk, ss_sold_date_sk IN (SELECT d_date_sk FROM store_dates)
    FROM store_sales
    UNION ALL
    SELECT 'ss_item_sk', 'i_item_sk', ss_item_sk, ss_item_sk IN (SELECT i_item_sk FROM store_items)
    FROM store_sales
    UNION ALL
    SELECT
        'ss_customer_sk', 'c_customer_sk', ss_customer_sk,
        ss_customer_sk IN (SELECT c_customer_sk FROM store_customers)
    FROM store_sales
    UNION ALL
    SELECT
        'sr_returned_date_sk', 'd_date_sk', sr_returned_date_sk,
        sr_returned_date_sk IN (SELECT d_date_sk FROM store_dates)
    FROM store_returns
    UNION ALL
    SELECT 'sr_item_sk', 'i_item_sk', sr_item_sk, sr_item_sk IN (SELECT i_item_sk FROM store_items)
    FROM store_returns
    UNION ALL
    SELECT
        'sr_customer_sk', 'c_customer_sk', sr_customer_sk,
        sr_customer_sk IN (SELECT c_customer_sk FROM store_customers)
    FROM store_returns
    UNION ALL
    SELECT
        'sr_ticket_number', 'ss_ticket_number', sr_ticket_number,
        sr_ticket_number IN (SELECT ss_ticket_number FROM store_sales)
    FROM store_returns
),
declared (child_column, parent_column) AS (
    VALUES
        ('ss_sold_date_sk', 'd_date_sk'), ('ss_item_sk', 'i_item_sk'), ('ss_customer_sk', 'c_customer_sk'),
        ('sr_returned_date_sk', 'd_date_sk'), ('sr_item_sk', 'i_item_sk'), ('sr_customer_sk', 'c_customer_sk'),
        ('sr_ticket_number', 'ss_ticket_number')
)
SELECT
    child_column,
    parent_column,
    count(children.child_column) AS child_rows,
    child_rows - count(child_key) AS null_rows,
    count(child_key) FILTER (has_parent IS NOT TRUE) AS orphan_rows,
    count(DISTINCT child_key) FILTER (has_parent IS NOT TRUE) AS orphan_keys
FROM declared LEFT JOIN children USING (child_column, parent_column)
GROUP BY child_column, parent_column
