"""The customer, product and date dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    dayname,
    dayofmonth,
    dayofweek,
    lit,
    month,
    monthname,
    quarter,
    weekofyear,
    year,
)

from tillhouse.vault.models import SAT_CUSTOMER, SAT_PRODUCT

# The calendar runs from 2020-01-01 through 2030-12-13.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_DAYS = 4000


def dim_customer(current_versions: DataFrame) -> DataFrame:
    """Build the customer dimension, one row per customer, from the current satellite versions."""
    keys = ("customer_hk", "customer_hk AS customer_sk", "customer_id")
    return current_versions.selectExpr(
        *keys, *SAT_CUSTOMER.attributes, "load_date AS effective_from"
    )


def dim_product(current_versions: DataFrame) -> DataFrame:
    """Build the product dimension, one row per product, from the current satellite versions."""
    return current_versions.selectExpr(
        "product_hk",
        "product_id",
        *SAT_PRODUCT.attributes,
        "load_date AS effective_from"
    )


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    num_days: int = CALENDAR_DAYS,
    weekend: Sequence[str] = ("Sat", "Sun"),
) -> DataFrame:
    """Build the date dimension, one row per day. `day_of_week` starts at 0 for Sunday; weeks are ISO weeks."""
    date_key = col("date_key")
    date_spine = spark.range(0, num_days, 1, 1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_key")
    )
    return date_spine.withColumns(
        {
            "year": year(date_key),
            "month": month(date_key),
            "day": dayofmonth(date_key),
            "day_of_week": dayofweek(date_key) - 1,
            "day_name": dayname(date_key),
            "month_name": monthname(date_key),
            "quarter": quarter(date_key),
            "week_of_year": weekofyear(date_key),
            "is_weekend": dayname(date_key).isin(*weekend),
        }
    )


def with_calendar(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    *expressions: str,
    how: str = "left"
) -> DataFrame:
    """Join calendar `expressions` on `date_col`. With a left join, they are null for dates outside the calendar.

    The calendar has a fixed number of rows, so it is always broadcast.
    """
    date_lookup = broadcast(calendar.selectExpr("date_key AS _day", *expressions))
    return df.join(date_lookup, col(date_col) == col("_day"), how).drop("_day")
