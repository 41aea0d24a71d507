"""Column layouts of the store files, in file order. They follow the public TPC-DS schema."""

from tillhouse.sources.delimited import DATE, INTEGER, Layout, columns, decimal, text

AMOUNT = decimal(7, 2)

SALES = Layout(
    "store_sales",
    "bulk_store_sales",
    (
        *columns(
            INTEGER,
            "ss_sold_date_sk ss_sold_time_sk ss_item_sk ss_customer_sk ss_cdemo_sk ss_hdemo_sk",
        ),
        *columns(
            INTEGER, "ss_addr_sk ss_store_sk ss_promo_sk ss_ticket_number ss_quantity"
        ),
        *columns(
            AMOUNT, "ss_wholesale_cost ss_list_price ss_sales_price ss_ext_discount_amt"
        ),
        *columns(
            AMOUNT,
            "ss_ext_sales_price ss_ext_wholesale_cost ss_ext_list_price ss_ext_tax",
        ),
        *columns(AMOUNT, "ss_coupon_amt ss_net_paid ss_net_paid_inc_tax ss_net_profit"),
    ),
)

RETURNS = Layout(
    "store_returns",
    "bulk_store_returns",
    (
        *columns(
            INTEGER,
            "sr_returned_date_sk sr_return_time_sk sr_item_sk sr_customer_sk sr_cdemo_sk sr_hdemo_sk",
        ),
        *columns(
            INTEGER,
            "sr_addr_sk sr_store_sk sr_reason_sk sr_ticket_number sr_return_quantity",
        ),
        *columns(
            AMOUNT,
            "sr_return_amt sr_return_tax sr_return_amt_inc_tax sr_fee sr_return_ship_cost",
        ),
        *columns(
            AMOUNT, "sr_refunded_cash sr_reversed_charge sr_store_credit sr_net_loss"
        ),
    ),
)

CUSTOMERS = Layout(
    "customer",
    "bulk_customer",
    (
        *columns(INTEGER, "c_customer_sk"),
        *columns(text(16), "c_customer_id"),
        *columns(INTEGER, "c_current_cdemo_sk c_current_hdemo_sk c_current_addr_sk"),
        *columns(INTEGER, "c_first_shipto_date_sk c_first_sales_date_sk"),
        *columns(text(10), "c_salutation"),
        *columns(text(20), "c_first_name"),
        *columns(text(30), "c_last_name"),
        *columns(text(1), "c_preferred_cust_flag"),
        *columns(INTEGER, "c_birth_day c_birth_month c_birth_year"),
        *columns(text(20), "c_birth_country"),
        *columns(text(13), "c_login"),
        *columns(text(50), "c_email_address"),
        *columns(INTEGER, "c_last_review_date_sk"),
    ),
)

ITEMS = Layout(
    "item",
    "bulk_item",
    (
        *columns(INTEGER, "i_item_sk"),
        *columns(text(16), "i_item_id"),
        *columns(DATE, "i_rec_start_date i_rec_end_date"),
        *columns(text(200), "i_item_desc"),
        *columns(AMOUNT, "i_current_price i_wholesale_cost"),
        *columns(INTEGER, "i_brand_id"),
        *columns(text(50), "i_brand"),
        *columns(INTEGER, "i_class_id"),
        *columns(text(50), "i_class"),
        *columns(INTEGER, "i_category_id"),
        *columns(text(50), "i_category"),
        *columns(INTEGER, "i_manufact_id"),
        *columns(text(50), "i_manufact"),
        *columns(text(20), "i_size i_formulation i_color"),
        *columns(text(10), "i_units i_container"),
        *columns(INTEGER, "i_manager_id"),
        *columns(text(50), "i_product_name"),
    ),
)

DATES = Layout(
    "date_dim",
    "bulk_date_dim",
    (
        *columns(INTEGER, "d_date_sk"),
        *columns(text(16), "d_date_id"),
        *columns(DATE, "d_date"),
        *columns(
            INTEGER,
            "d_month_seq d_week_seq d_quarter_seq d_year d_dow d_moy d_dom d_qoy",
        ),
        *columns(INTEGER, "d_fy_year d_fy_quarter_seq d_fy_week_seq"),
        *columns(text(9), "d_day_name"),
        *columns(text(6), "d_quarter_name"),
        *columns(text(1), "d_holiday d_weekend d_following_holiday"),
        *columns(INTEGER, "d_first_dom d_last_dom d_same_day_ly d_same_day_lq"),
        *columns(
            text(1),
            "d_current_day d_current_week d_current_month d_current_quarter d_current_year",
        ),
    ),
)

LAYOUTS = (SALES, RETURNS, CUSTOMERS, ITEMS, DATES)
