"""Rule suites for the four staging tables and three mart tables."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column

from tillhouse.marts.dimensions import CALENDAR_START
from tillhouse.quality.rules import (
    Rule,
    between,
    contains_set,
    earliest,
    exists,
    in_set,
    latest,
    mean,
    not_null,
    regex,
    row_count,
    stdev,
    unique,
)
from tillhouse.vocabulary import (
    CUSTOMER_SEGMENTS,
    EMAIL_PATTERN,
    ORDER_STATUSES,
    PERFORMANCE_TIERS,
    VALID_AMOUNT_RANGE,
    RETURN_REASONS,
    VALUE_TIERS,
)


def months_before(day: date, months: int) -> date:
    """Subtract `months` from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


def _key(column: str) -> list[Rule]:
    return [not_null(column), unique(column)]


def build_suites(run_date: date) -> dict[str, list[Rule]]:
    """Build the rule suite for each table. Freshness and history depth bounds are relative to the run date."""
    return build_staging_suites(run_date) | _build_mart_suites(run_date)


def build_staging_suites(run_date: date | Column) -> dict[str, list[Rule]]:
    """Build the staging rule suites. Pass a column as `run_date` to evaluate multiple days at once."""
    return {
        "stg_products": [
            exists("product_id"),
            *_key("product_id"),
            not_null("product_name"),
            between("price", 0, 100_000),
            row_count(1, 100_000),
            mean("price", 5, 2_000),
            between("rating", 0, 5),
            between("stock_quantity", 0, 100_000),
        ],
        "stg_customers": [
            *_key("customer_id"),
            regex("email", EMAIL_PATTERN),
            row_count(100, 100),
            unique("email"),
        ],
        "stg_orders": [
            exists("order_id"),
            *_key("order_id"),
            in_set("status", ORDER_STATUSES),
            between("order_date", CALENDAR_START, run_date),
            latest("order_date", run_date),
            between("total_amount", *VALID_AMOUNT_RANGE),
            mean("total_amount", 50, 400),
            row_count(100, 100_000),
        ],
        "stg_returns": [
            not_null("return_id"),
            in_set("return_reason", RETURN_REASONS),
            between("return_date", CALENDAR_START, run_date),
            between("refund_amount", *VALID_AMOUNT_RANGE),
            latest("return_date", run_date),
        ],
    }


def _build_mart_suites(run_date: date) -> dict[str, list[Rule]]:
    return {
        "fact_orders": [
            *_key("order_id"),
            *map(not_null, ["customer_sk", "product_sk"]),
            contains_set("status", ORDER_STATUSES),
            mean("total_amount", 50, 400),
            stdev("total_amount", 10, 300),
            between("total_amount", *VALID_AMOUNT_RANGE),
            latest("order_date", run_date),
            earliest("order_date", CALENDAR_START, months_before(run_date, 6)),
            between("is_returned", 0, 1),
            row_count(100, 10_000_000),
        ],
        "fact_returns": [
            *_key("return_id"),
            not_null("customer_sk"),
            in_set("return_reason", RETURN_REASONS),
            between("refund_amount", *VALID_AMOUNT_RANGE),
            between("refund_amount", 0.01, 500),
            latest("return_date", run_date),
            contains_set("return_reason", RETURN_REASONS),
        ],
        "wide_orders": [
            *_key("order_id"),
            *map(not_null, ["customer_id", "product_id", "first_name", "product_name"]),
            *map(
                not_null,
                [
                    "customer_lifetime_value",
                    "customer_total_orders",
                    "product_revenue_rank",
                ],
            ),
            not_null("customer_segment"),
            in_set("customer_segment", CUSTOMER_SEGMENTS),
            in_set("order_value_tier", VALUE_TIERS),
            in_set("product_performance_tier", PERFORMANCE_TIERS),
            between("customer_frequency_quartile", 1, 4),
            between("customer_monetary_quartile", 1, 4),
            between("customer_lifetime_value", 0.01, 10_000_000),
            between("product_category_revenue_share_pct", 0, 100),
            between("product_return_rate_pct", 0, 100),
            latest("order_date", run_date),
            contains_set("order_value_tier", VALUE_TIERS),
        ],
    }
