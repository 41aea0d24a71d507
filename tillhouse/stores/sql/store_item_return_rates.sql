WITH sold AS (
    SELECT ss_item_sk AS item_sk, try_cast(coalesce(sum(ss_quantity), 0) AS BIGINT) AS sold_quantity
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL
    GROUP BY ALL
),
brought_back AS (
    SELECT * FROM store_returns SEMI JOIN store_sales ON sr_item_sk = ss_item_sk AND sr_ticket_number = ss_ticket_number
)
SELECT
    item_sk,
    sold_quantity,
    count(sr_item_sk) AS matched_returns,
    try_cast(coalesce(sum(sr_return_quantity), 0) AS BIGINT) AS returned_quantity,
    coalesce(sum(sr_return_amt), 0)::DECIMAL(20, 2) AS returned_amount,
    try_cast(
        round((100000 * returned_quantity::HUGEINT // nullif(sold_quantity, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS DECIMAL(20, 2)
    ) AS return_rate_pct
FROM sold LEFT JOIN brought_back ON item_sk = sr_item_sk
GROUP BY item_sk, sold_quantity
