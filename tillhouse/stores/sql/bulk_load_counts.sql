SELECT
    table_name,
    count(line_no) AS lines_read,
    count(*) FILTER (is_loaded) AS rows_loaded,
    count(*) FILTER (NOT is_loaded) AS lines_skipped
FROM (
    VALUES ('bulk_store_sales'), ('bulk_store_returns'), ('bulk_customer'), ('bulk_item'), ('bulk_date_dim')
) AS declared (table_name)
LEFT JOIN judged_lines USING (table_name)
GROUP BY table_name
