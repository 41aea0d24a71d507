"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size rather than with its diameter, and the edge count never
increases. Each step is a per-node minimum followed by a lookup join, so no adjacency lists are built.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import repartition_by_row_count, materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(
    links: DataFrame, src_col: str, dst_col: str, *, link_count: int | None = None
) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node ID.

    Minimum nodes and isolated nodes are omitted, since each is its own component ID.
    If given, `link_count` determines the number of files written per iteration.
    """

    def materialize_edges(edges: DataFrame) -> DataFrame:
        return materialize(
            edges if link_count is None else repartition_by_row_count(edges, link_count)
        )

    edges = materialize_edges(
        links.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while True:
        edges = materialize_edges(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
