SELECT
    try_cast(fields[1] AS BIGINT) AS d_date_sk,
    nullif(fields[2], '') AS d_date_id,
    try_cast(fields[3] AS DATE) AS d_date,
    try_cast(fields[4] AS BIGINT) AS d_month_seq,
    try_cast(fields[5] AS BIGINT) AS d_week_seq,
    try_cast(fields[6] AS BIGINT) AS d_quarter_seq,
    try_cast(fields[7] AS BIGINT) AS d_year,
    try_cast(fields[8] AS BIGINT) AS d_dow,
    try_cast(fields[9] AS BIGINT) AS d_moy,
    try_cast(fields[10] AS BIGINT) AS d_dom,
    try_cast(fields[11] AS BIGINT) AS d_qoy,
    try_cast(fields[12] AS BIGINT) AS d_fy_year,
    try_cast(fields[13] AS BIGINT) AS d_fy_quarter_seq,
    try_cast(fields[14] AS BIGINT) AS d_fy_week_seq,
    nullif(fields[15], '') AS d_day_name,
    nullif(fields[16], '') AS d_quarter_name,
    nullif(fields[17], '') AS d_holiday,
    nullif(fields[18], '') AS d_weekend,
    nullif(fields[19], '') AS d_following_holiday,
    try_cast(fields[20] AS BIGINT) AS d_first_dom,
    try_cast(fields[21] AS BIGINT) AS d_last_dom,
    try_cast(fields[22] AS BIGINT) AS d_same_day_ly,
    try_cast(fields[23] AS BIGINT) AS d_same_day_lq,
    nullif(fields[24], '') AS d_current_day,
    nullif(fields[25], '') AS d_current_week,
    nullif(fields[26], '') AS d_current_month,
    nullif(fields[27], '') AS d_current_quarter,
    nullif(fields[28], '') AS d_current_year
FROM judged_lines
WHERE table_name = 'bulk_date_dim' AND is_loaded
