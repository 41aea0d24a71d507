-- Every line of the store files with its fields, and the leftmost field that does not fit its column.
-- A layout lists name:kind, where a number as the kind is the greatest length of a text.
WITH layouts (table_name, layout) AS (
    VALUES
        ('bulk_store_sales', '
            ss_sold_date_sk:integer ss_sold_time_sk:integer ss_item_sk:integer ss_customer_sk:integer
            ss_cdemo_sk:integer ss_hdemo_sk:integer ss_addr_sk:integer ss_store_sk:integer ss_promo_sk:integer
            ss_ticket_number:integer ss_quantity:integer ss_wholesale_cost:amount ss_list_price:amount
            ss_sales_price:amount ss_ext_discount_amt:amount ss_ext_sales_price:amount
            ss_ext_wholesale_cost:amount ss_ext_list_price:amount ss_ext_tax:amount ss_coupon_amt:amount
            ss_net_paid:amount ss_net_paid_inc_tax:amount ss_net_profit:amount
        '),
        ('bulk_store_returns', '
            sr_returned_date_sk:integer sr_return_time_sk:integer sr_item_sk:integer sr_customer_sk:integer
            sr_cdemo_sk:integer sr_hdemo_sk:integer sr_addr_sk:integer sr_store_sk:integer sr_reason_sk:integer
            sr_ticket_number:integer sr_return_quantity:integer sr_return_amt:amount sr_return_tax:amount
            sr_return_amt_inc_tax:amount sr_fee:amount sr_return_ship_cost:amount sr_refunded_cash:amount
            sr_reversed_charge:amount sr_store_credit:amount sr_net_loss:amount
        '),
        ('bulk_customer', '
            c_customer_sk:integer c_customer_id:16 c_current_cdemo_sk:integer c_current_hdemo_sk:integer
            c_current_addr_sk:integer c_first_shipto_date_sk:integer c_first_sales_date_sk:integer
            c_salutation:10 c_first_name:20 c_last_name:30 c_preferred_cust_flag:1 c_birth_day:integer
            c_birth_month:integer c_birth_year:integer c_birth_country:20 c_login:13 c_email_address:50
            c_last_review_date_sk:integer
        '),
        ('bulk_item', '
            i_item_sk:integer i_item_id:16 i_rec_start_date:day i_rec_end_date:day i_item_desc:200
            i_current_price:amount i_wholesale_cost:amount i_brand_id:integer i_brand:50 i_class_id:integer
            i_class:50 i_category_id:integer i_category:50 i_manufact_id:integer i_manufact:50 i_size:20
            i_formulation:20 i_color:20 i_units:10 i_container:10 i_manager_id:integer i_product_name:50
        '),
        ('bulk_date_dim', '
            d_date_sk:integer d_date_id:16 d_date:day d_month_seq:integer d_week_seq:integer
            d_quarter_seq:integer d_year:integer d_dow:integer d_moy:integer d_dom:integer d_qoy:integer
            d_fy_year:integer d_fy_quarter_seq:integer d_fy_week_seq:integer d_day_name:9 d_quarter_name:6
            d_holiday:1 d_weekend:1 d_following_holiday:1 d_first_dom:integer d_last_dom:integer
            d_same_day_ly:integer d_same_day_lq:integer d_current_day:1 d_current_week:1 d_current_month:1
            d_current_quarter:1 d_current_year:1
        ')
),
all_lines AS (
    SELECT 'bulk_store_sales' AS table_name, * FROM bulk_store_sales
    UNION ALL SELECT 'bulk_store_returns', * FROM bulk_store_returns
    UNION ALL SELECT 'bulk_customer', * FROM bulk_customer
    UNION ALL SELECT 'bulk_item', * FROM bulk_item
    UNION ALL SELECT 'bulk_date_dim', * FROM bulk_date_dim
),
cells AS (
    SELECT
        table_name,
        file_name,
        line_no,
        unnest(range(len(regexp_extract_all(layout, ':')))) AS place,
        unnest(regexp_extract_all(layout, '(\w+):', 1)) AS column_name,
        unnest(regexp_extract_all(layout, ':(\w+)', 1)) AS kind,
        unnest(string_split(line_text, '|')) AS cell
    FROM all_lines JOIN layouts USING (table_name)
),
misfits AS (
    SELECT table_name, file_name, line_no, arg_min(column_name, place) AS bad_column, arg_min(cell, place) AS bad_value
    FROM cells
    WHERE cell <> '' AND CASE kind
        WHEN 'integer' THEN try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT) IS NULL
        WHEN 'amount' THEN try_cast(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(7, 2)) IS NULL
        WHEN 'day' THEN try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
        ELSE length(cell) > try_cast(kind AS INTEGER)
    END
    GROUP BY ALL
)
SELECT *, string_split(line_text, '|') AS fields, line_text <> '' AND bad_column IS NULL AS is_loaded
FROM all_lines LEFT JOIN misfits USING (table_name, file_name, line_no)
