"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_first, row_number


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, treating null as the greatest value.

    Null keys form one group. Spark plans this filter as a window group limit before and after the shuffle,
    so each input task emits one row per key regardless of the number of duplicates. Unlike `max_by` over a
    struct, this allows column pruning down to the scan.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_first(name) for name in order_by)
    )
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )
