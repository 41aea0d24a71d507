"""Test connected components against an in-memory reference implementation."""

from random import Random

from tests.builders import create_df
from tillhouse.operators import components
from tillhouse.operators.components import connected_components


def reference_components(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }


def compute_components(spark, edges):
    rows = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), "a", "b"
    ).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_random_graph_with_hub_self_loops_and_duplicate_edges(spark):
    rng = Random(2)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(200)]
    edges += [(999, node) for node in range(500, 600)] + [(7000, 7000)] + edges[:20]
    assert compute_components(spark, edges) == reference_components(edges)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    nodes = Random(4).sample(range(512), 512)
    edges = list(zip(nodes, nodes[1:]))
    iterations = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: iterations.append(1) or original_materialize(df),
    )
    assert compute_components(spark, edges) == reference_components(edges)
    assert len(iterations) <= 12


def test_handles_empty_graph(spark):
    assert compute_components(spark, []) == {}
