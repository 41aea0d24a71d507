SELECT
    try_cast(fields[1] AS BIGINT) AS i_item_sk,
    nullif(fields[2], '') AS i_item_id,
    try_cast(fields[3] AS DATE) AS i_rec_start_date,
    try_cast(fields[4] AS DATE) AS i_rec_end_date,
    nullif(fields[5], '') AS i_item_desc,
    try_cast(fields[6] AS DECIMAL(7, 2)) AS i_current_price,
    try_cast(fields[7] AS DECIMAL(7, 2)) AS i_wholesale_cost,
    try_cast(fields[8] AS BIGINT) AS i_brand_id,
    nullif(fields[9], '') AS i_brand,
    try_cast(fields[10] AS BIGINT) AS i_class_id,
    nullif(fields[11], '') AS i_class,
    try_cast(fields[12] AS BIGINT) AS i_category_id,
    nullif(fields[13], '') AS i_category,
    try_cast(fields[14] AS BIGINT) AS i_manufact_id,
    nullif(fields[15], '') AS i_manufact,
    nullif(fields[16], '') AS i_size,
    nullif(fields[17], '') AS i_formulation,
    nullif(fields[18], '') AS i_color,
    nullif(fields[19], '') AS i_units,
    nullif(fields[20], '') AS i_container,
    try_cast(fields[21] AS BIGINT) AS i_manager_id,
    nullif(fields[22], '') AS i_product_name
FROM judged_lines
WHERE table_name = 'bulk_item' AND is_loaded
