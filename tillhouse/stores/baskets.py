"""Market basket analysis of store sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, ceil, col, count, max_by

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize

# Salt the self-join into blocks of about this many items, so a huge basket spreads over many tasks to avoid skew.
_BLOCK_ITEMS = 128


def compute_basket_affinity(sales_df: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for item pairs that appear together on at least two tickets.

    A basket is the set of items on one ticket and is never truncated. Two kinds of pairs are pruned before the
    self-join because they cannot reach the threshold: those with an item that appears in only one basket, and those
    found only in the largest basket. That basket is added to the counts afterwards, so the cost of a catch-all
    ticket is linear in its line count.
    """
    lines_df = materialize(
        sales_df.selectExpr("ss_ticket_number AS ticket", "ss_item_sk AS item")
        .dropna()
        .distinct()
    )
    basket_count, largest_ticket = (
        lines_df.groupBy("ticket")
        .count()
        .agg(count("*"), max_by("ticket", "count"))
        .first()
    )
    is_largest = col("ticket").eqNullSafe(largest_ticket)
    item_counts_df = lines_df.groupBy("item").agg(
        count("*").alias("tickets"), bool_or(is_largest).alias("in_largest")
    )
    frequent_items_df = materialize(item_counts_df.filter("tickets > 1"))

    candidates_df = lookup_join(
        lines_df.filter(~is_largest), frequent_items_df, ["item"], how="inner"
    )
    block_counts_df = candidates_df.groupBy("ticket").agg(
        ceil(count("*") / _BLOCK_ITEMS).alias("blocks")
    )
    basket_items_df = materialize(
        lookup_join(candidates_df, block_counts_df, ["ticket"])
    )
    item_struct = "struct(item, tickets, in_largest)"
    salted_df = basket_items_df.selectExpr(
        "ticket", "pmod(xxhash64(item), blocks) AS block", f"{item_struct} AS a"
    )
    replicated_df = basket_items_df.selectExpr(
        "ticket", "explode(sequence(0, blocks - 1)) AS block", f"{item_struct} AS b"
    )
    return (
        salted_df.join(replicated_df, ["ticket", "block"])
        .filter("a.item < b.item")
        .groupBy("a", "b")
        .count()
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "count + int(a.in_largest AND b.in_largest) AS pair_tickets",
            "a.tickets AS a_tickets",
            "b.tickets AS b_tickets",
        )
        .filter("pair_tickets > 1")
        .selectExpr(
            "*",
            f"try_divide(pair_tickets, {basket_count}) AS support",
            "pair_tickets / a_tickets AS confidence_a_to_b",
            "pair_tickets / b_tickets AS confidence_b_to_a",
            f"double(pair_tickets) * {basket_count} / (double(a_tickets) * b_tickets) AS lift",
        )
    )
