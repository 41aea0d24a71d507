"""Data quality checks and reports on the loaded store tables, whose keys may be duplicated, null or orphaned.

A total quantity that overflows a 64-bit integer is reported as null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import as_money, percent, sum_as_decimal
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import lookup_join

# Maps each foreign key column to the parent column it references.
REFERENCES = {
    "ss_sold_date_sk": "d_date_sk",
    "ss_item_sk": "i_item_sk",
    "ss_customer_sk": "c_customer_sk",
    "sr_returned_date_sk": "d_date_sk",
    "sr_item_sk": "i_item_sk",
    "sr_customer_sk": "c_customer_sk",
    "sr_ticket_number": "ss_ticket_number",
}


def check_referential_integrity(tables: Iterable[DataFrame]) -> DataFrame:
    """Count child rows, null-key rows, orphan rows and distinct orphan keys for each foreign key.

    Child and parent keys for all relationships go through a single aggregation, so each table is scanned once.
    """

    def unpivot_keys(df: DataFrame) -> DataFrame:
        stack_rows = [
            f"'{child}', {column}, {column == child}"
            for child, parent in REFERENCES.items()
            for column in (child, parent)
            if column in df.columns
        ]
        return df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (child_column, key, is_child)"
        )

    per_key_df = (
        union_all(map(unpivot_keys, tables))
        .groupBy("child_column", "key")
        .agg(
            count_if("is_child").alias("children"),
            expr("key IS NOT NULL AND bool_and(is_child) AS is_orphan"),
        )
    )
    counts_df = per_key_df.groupBy("child_column").agg(
        F.sum("children").alias("child_rows"),
        expr("sum(children) FILTER (WHERE key IS NULL) AS null_rows"),
        expr("sum(children) FILTER (WHERE is_orphan) AS orphan_rows"),
        count_if("is_orphan").alias("orphan_keys"),
    )
    foreign_keys_df = create_literal_df(
        counts_df.sparkSession,
        (
            {"child_column": child, "parent_column": parent}
            for child, parent in REFERENCES.items()
        ),
        "child_column string, parent_column string",
    )
    return foreign_keys_df.join(counts_df, "child_column", "left").fillna(0)


def compute_category_month_sales(
    sales_df: DataFrame, items_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Aggregate line count, ticket count, quantity, net paid and net profit by category and month.

    Duplicate item and date keys are resolved to their minimum category or date, so each sale is counted once.
    """
    categories_df = items_df.groupBy(col("i_item_sk").alias("ss_item_sk")).agg(
        F.min("i_category").alias("category")
    )
    sales_month = trunc(F.min("d_date"), "month").alias("sales_month")
    months_df = dates_df.groupBy(col("d_date_sk").alias("ss_sold_date_sk")).agg(
        sales_month
    )
    enriched_df = lookup_join(
        lookup_join(sales_df, months_df, ["ss_sold_date_sk"]),
        categories_df,
        ["ss_item_sk"],
    )
    return enriched_df.groupBy("category", "sales_month").agg(
        count("*").alias("line_count"),
        count_distinct("ss_ticket_number").alias("ticket_count"),
        sum_as_decimal("ss_quantity").try_cast("bigint").alias("quantity"),
        as_money(F.sum("ss_net_paid")).alias("net_paid"),
        as_money(F.sum("ss_net_profit")).alias("net_profit"),
    )


def compute_item_return_rates(sales_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Compute the return rate for each sold item, counting only returns that match a sale on ticket and item.

    Sales and returns are unioned and aggregated by ticket and item rather than joined. This avoids join
    fan-out, so a return is counted once even if the item appears on several lines of the ticket.
    """
    transactions_df = union_all(
        [
            sales_df.selectExpr(
                "ss_item_sk AS item_sk",
                "ss_ticket_number AS ticket",
                "true AS is_sale",
                "ss_quantity",
            ),
            returns_df.selectExpr(
                "sr_item_sk AS item_sk",
                "sr_ticket_number AS ticket",
                "false AS is_sale",
                "sr_return_quantity",
                "sr_return_amt",
            ),
        ]
    )
    per_ticket_df = transactions_df.groupBy("item_sk", "ticket").agg(
        expr("item_sk IS NOT NULL AND bool_or(is_sale) AS was_sold"),
        sum_as_decimal("ss_quantity").alias("sold"),
        count_if(~col("is_sale")).alias("returns"),
        sum_as_decimal("sr_return_quantity").alias("returned"),
        F.sum("sr_return_amt").alias("refunded"),
    )

    def sum_matched(column: str) -> Column:
        return zeroifnull(F.sum(when(isnotnull("ticket"), col(column))))

    per_item_df = (
        per_ticket_df.filter("was_sold")
        .groupBy("item_sk")
        .agg(
            zeroifnull(F.sum("sold")).try_cast("bigint").alias("sold_quantity"),
            sum_matched("returns").alias("matched_returns"),
            sum_matched("returned").try_cast("bigint").alias("returned_quantity"),
            as_money(sum_matched("refunded")).alias("returned_amount"),
        )
    )
    return per_item_df.withColumn(
        "return_rate_pct", percent(col("returned_quantity"), col("sold_quantity"))
    )
