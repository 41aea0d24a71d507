SELECT
    try_cast(fields[1] AS BIGINT) AS c_customer_sk,
    nullif(fields[2], '') AS c_customer_id,
    try_cast(fields[3] AS BIGINT) AS c_current_cdemo_sk,
    try_cast(fields[4] AS BIGINT) AS c_current_hdemo_sk,
    try_cast(fields[5] AS BIGINT) AS c_current_addr_sk,
    try_cast(fields[6] AS BIGINT) AS c_first_shipto_date_sk,
    try_cast(fields[7] AS BIGINT) AS c_first_sales_date_sk,
    nullif(fields[8], '') AS c_salutation,
    nullif(fields[9], '') AS c_first_name,
    nullif(fields[10], '') AS c_last_name,
    nullif(fields[11], '') AS c_preferred_cust_flag,
    try_cast(fields[12] AS BIGINT) AS c_birth_day,
    try_cast(fields[13] AS BIGINT) AS c_birth_month,
    try_cast(fields[14] AS BIGINT) AS c_birth_year,
    nullif(fields[15], '') AS c_birth_country,
    nullif(fields[16], '') AS c_login,
    nullif(fields[17], '') AS c_email_address,
    try_cast(fields[18] AS BIGINT) AS c_last_review_date_sk
FROM judged_lines
WHERE table_name = 'bulk_customer' AND is_loaded
