"""Group near-duplicate documents: MinHash LSH finds candidate pairs, and exact Jaccard similarity verifies them.

Documents with identical shingle sets are first collapsed into one node. The nodes in each bucket are then
compared with one centre, so a bucket of n nodes yields a star of n - 1 edges instead of all pairs. Nodes left
outside the bucket's largest component become centres themselves, a bounded number per iteration, until every pair
in the bucket is connected or known to be dissimilar. Bucket sizes are not capped, and a poor centre costs no recall.

A large (`crowded`) bucket still unresolved after the first iteration holds texts that share a common part but
otherwise differ. Prefix filtering rebuckets its nodes by their rarest shingles, which keeps every similar pair
together and separates nearly all others.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from tillhouse.llm.batches import (
    Columns,
    to_list_array,
    map_chunks,
    matrix_to_list_array,
)
from tillhouse.llm.minhash import band_buckets, shingle_sets, minhash_signatures
from tillhouse.llm.rows import (
    ROW_KEY,
    with_representative_text,
    select_representatives,
    keyed_texts,
    restore_columns,
    with_row_key,
    exclude_by_row_key,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, broadcast_lookup_join
from tillhouse.operators.scratch import (
    repartition_by_row_count,
    materialize,
    materialize_with_cleanup,
)

# Buckets with up to this many nodes are resolved in two iterations. Larger ones are flagged as `crowded`.
_SMALL_BUCKET_SIZE = 8
_MAX_CENTRES = 256

# Bucket membership. A match that must be found in this bucket lacks at least `private` of the node's `size` shingles.
_MEMBER_COLUMNS = ("bucket", "crowded", "node", "mates", "size", "private")
_EDGE_COLUMNS = ["leaf", "hub"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their shingle sets have a Jaccard similarity of at least `percent`.

    With 32 bands of 6 bins, the false negative rate is 1 in 17,000 at 80% similarity and negligible at 90%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 6

    def reached(self, intersection: Column, union: Column) -> Column:
        return 100 * intersection >= self.percent * union


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (its group's minimum id) and `kept` (ids match).

    Null texts and texts with no words are never linked. Duplicate rows each produce an output row, and different
    texts with the same id are separate documents. Null ids sort last, so `component_id` is null only if no
    member of the group has an id. Empty input returns no rows. Other columns are ignored.
    """
    grouped = _assign_groups(docs, _compute_signatures(docs, similarity), similarity)
    labelled = grouped.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `group_near_duplicates` group, preserving all columns."""

    def find_duplicate_keys() -> DataFrame:
        is_canonical = expr(
            "doc_id <=> first.doc_id AND fingerprint = first.fingerprint"
        ).alias("leads")
        signatures = _compute_signatures(docs, similarity)
        key_counts = (
            _assign_groups(docs, signatures, similarity)
            .groupBy(*ROW_KEY, is_canonical)
            .count()
        )
        return repartition_by_row_count(
            key_counts.filter("NOT leads OR count > 1"), signatures.count()
        )

    duplicate_keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    duplicate_canonical_keys = duplicate_keys.filter("leads").select(*ROW_KEY)
    if duplicate_canonical_keys.isEmpty():
        return exclude_by_row_key(docs, duplicate_keys)
    canonical_rows = lookup_join(
        with_row_key(docs),
        materialize(duplicate_canonical_keys),
        ROW_KEY,
        match_nulls=True,
        how="semi",
    )
    return exclude_by_row_key(docs, duplicate_keys).union(
        restore_columns(canonical_rows.dropDuplicates(ROW_KEY), docs)
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each document's row key, `n_shingles`, shingle set `digest` and LSH `buckets`."""

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        signatures = minhash_signatures(sets, similarity.bands * similarity.band_bins)
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": chunk["fingerprint"],
            "n_shingles": [len(shingle_set) for shingle_set in sets],
            "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            "buckets": matrix_to_list_array(band_buckets(signatures, similarity.bands)),
        }

    schema = "doc_id long, fingerprint long, n_shingles long, digest binary, buckets array<long>"
    return materialize(map_chunks(keyed_texts(docs), hash_chunk, schema))


def _assign_groups(
    docs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's row key, `n_shingles`, and its group's canonical row key as `first`."""
    distinct_sets = select_representatives(
        signatures.filter("n_shingles > 0"), "digest", "n_shingles", "buckets"
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    labelled = _with_component_label(nodes, _find_components(docs, nodes, similarity))
    canonical_keys = labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
    canonical_by_digest = lookup_join(labelled, canonical_keys, ["label"]).select(
        "digest", "first"
    )
    joined = lookup_join(signatures, canonical_by_digest, ["digest"])
    return joined.select(
        *ROW_KEY, "n_shingles", coalesce("first", sort_key).alias("first")
    )


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        lookup_join(df, components, ["node"])
        .withColumn("label", coalesce("component", "node"))
        .drop("component")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `component` for each node connected to a node with a smaller id."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    node_count = nodes.count()
    collisions = materialize(
        repartition_by_row_count(
            lookup_join(node_buckets, shared_buckets, ["bucket"], how="inner"),
            node_count,
        )
    )
    sets = _compute_shingle_sets(
        docs,
        materialize(
            repartition_by_row_count(_find_candidates(nodes, collisions), node_count)
        ),
        similarity,
    )
    member_count = collisions.count()

    def repartition_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(repartition_by_row_count(df, member_count))

    members = repartition_and_materialize(
        lookup_join(collisions, sets.drop("shingles"), ["node"])
        .withColumns({"crowded": col("count") > _SMALL_BUCKET_SIZE, "private": lit(0)})
        .selectExpr(*_MEMBER_COLUMNS, "node AS label", "true AS outside")
    )

    components = members.selectExpr("node", "node AS component").limit(0)
    compared_edges = []
    for iteration in count():
        centres = _select_centres(
            members, min(_SMALL_BUCKET_SIZE**iteration, _MAX_CENTRES)
        )
        edges = _build_star_edges(members, centres, similarity)
        new_edges = (
            edges.join(union_all(compared_edges), _EDGE_COLUMNS, "anti")
            if compared_edges
            else edges
        )
        compared_edges.append(
            repartition_and_materialize(_confirm(new_edges, sets, similarity))
        )
        links = compared_edges[-1].filter("linked").select(*_EDGE_COLUMNS)
        if not links.isEmpty():
            links = links.union(components)
            components = connected_components(
                links, *_EDGE_COLUMNS, link_count=links.count()
            )

        pending_members = members.join(
            centres.filter("NOT crowded"), ["bucket", "node"], "anti"
        )
        members = repartition_and_materialize(
            _find_unresolved_members(pending_members, components, similarity)
        )
        if iteration == 0 and not members.filter("crowded").isEmpty():
            large_bucket_nodes = repartition_and_materialize(
                members.filter("crowded").select("node", "crowded").distinct()
            )
            rebucketed = _prefix_filter_buckets(
                broadcast_lookup_join(sets, large_bucket_nodes, ["node"]).filter(
                    "crowded"
                ),
                similarity,
            )
            pending_members = repartition_and_materialize(
                union_all([members.filter("NOT crowded"), rebucketed])
            )
            members = repartition_and_materialize(
                _find_unresolved_members(pending_members, components, similarity)
            )
        if members.filter("outside").isEmpty():
            return components


def _find_candidates(nodes: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the representative of each node that shares a bucket, with its total collision count as `mates`."""
    collision_counts = collisions.groupBy("node").agg(
        F.sum(col("count") - 1).alias("mates")
    )
    return nodes.select("node", *ROW_KEY, "repeated").join(collision_counts, "node")


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node`, `mates`, `shingles` and the shingle count `size` for each of the materialized `candidates`.

    Re-reading the candidates' texts is cheaper than storing the shingle sets of all documents.
    """

    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        sizes = [len(shingle_set) for shingle_set in sets]
        shingles = to_list_array(np.concatenate(sets).view(np.int64), sizes)
        return {
            "node": chunk["node"],
            "mates": chunk["mates"],
            "size": sizes,
            "shingles": shingles,
        }

    texts = with_representative_text(docs, candidates, few=True).select(
        "node", "mates", "text"
    )
    return materialize(
        map_chunks(
            texts,
            shingle_chunk,
            "node long, mates long, size long, shingles array<long>",
        )
    )


def _prefix_filter_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node to one bucket for each of its rarest shingles.

    With shingles sorted by ascending frequency, similar sets share a shingle in their prefixes (Xiao et al., 2008).
    They only need comparing in the bucket of their first shared shingle, so earlier shingles count as `private`.
    """
    exploded = sets.withColumn("bucket", explode("shingles"))
    frequencies = exploded.groupBy("bucket").agg(F.count("*").alias("holders"))
    rank = row_number().over(Window.partitionBy("node").orderBy("holders", "bucket"))
    return (
        lookup_join(exploded.drop("shingles"), frequencies, ["bucket"])
        .withColumns({"private": rank - 1, "crowded": lit(False)})
        .filter(
            expr("holders > 1")
            & similarity.reached(expr("size - private"), col("size"))
        )
        .select(*_MEMBER_COLUMNS)
    )


def _select_centres(members: DataFrame, max_per_bucket: int) -> DataFrame:
    """Select the nodes most likely to match: up to `max_per_bucket` outside a bucket's largest component, one in it."""
    rank_window = Window.partitionBy("bucket", "outside").orderBy(
        "private", desc("mates"), "node"
    )
    ranked = members.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= max_per_bucket).filter("outside OR place = 1")


def _build_star_edges(
    members: DataFrame, centres: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build distinct edges from each centre to the bucket members in other components that could be similar.

    A node is paired with only the best centre across its `crowded` buckets, since it is rebucketed if that fails.
    An edge's `hub` is the endpoint with more collisions (`mates`), and its `leaf` is the other.
    """
    bucket_centres = centres.select(
        "bucket", struct("node", "mates", "size", "private", "label").alias("centre")
    )
    max_intersection = expr("least(size - private, centre.size - centre.private)")
    is_candidate = similarity.reached(
        max_intersection, expr("size + centre.size") - max_intersection
    )
    return (
        lookup_join(members, bucket_centres, ["bucket"], how="inner")
        .filter(expr("label != centre.label") & is_candidate)
        .groupBy(
            struct("mates", "node").alias("own"), expr("if(crowded, NULL, centre.node)")
        )
        .agg(F.max(struct("centre.mates", "centre.node")).alias("partner"))
        .selectExpr(
            "least(own, partner).node AS leaf", "greatest(own, partner).node AS hub"
        )
        .distinct()
    )


def _confirm(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each edge as `linked` if the exact Jaccard similarity of its endpoints meets the threshold.

    The leaf sets are joined first so that partition sizes reflect each hub's workload and Spark can split skewed ones.
    """
    for endpoint in _EDGE_COLUMNS:
        edges = lookup_join(
            edges,
            sets.selectExpr(f"node AS {endpoint}", f"shingles AS {endpoint}_set"),
            [endpoint],
            how="inner",
        )
    overlaps = edges.selectExpr(
        *_EDGE_COLUMNS,
        "bigint(size(array_intersect(leaf_set, hub_set))) AS shared",
        "bigint(size(leaf_set)) + size(hub_set) AS sizes",
    )
    return overlaps.select(
        *_EDGE_COLUMNS,
        similarity.reached(col("shared"), expr("sizes - shared")).alias("linked"),
    )


def _find_unresolved_members(
    pending_members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still link two components in their bucket, flagged `outside` if not in the largest."""
    members = _with_component_label(
        pending_members.select(*_MEMBER_COLUMNS), components
    )
    min_aggs = [F.min("size").alias("size"), F.min("private").alias("private")]
    largest_component = max_by("label", struct("nodes", "label")).alias("label")
    unresolved_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.count("*").alias("nodes"), *min_aggs)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("labels"),
            struct(largest_component, *min_aggs).alias("best"),
        )
        .filter("labels > 1")
    )
    min_union = expr("greatest(size + best.private, private + best.size)")
    return (
        lookup_join(members, unresolved_buckets, ["bucket"], how="inner")
        .filter(similarity.reached(expr("size - private"), min_union))
        .selectExpr(*_MEMBER_COLUMNS, "label", "label != best.label AS outside")
    )
