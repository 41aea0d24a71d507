"""Test reconciling multiple targets against one source in a single pass. All test data is synthetic."""

from tests.builders import create_df, values
from tests.plans import get_plan_text
from tillhouse.quality.monitoring import ReconciliationSpec, reconcile


def test_targets_of_same_source_share_one_shuffle_and_are_reported_separately(spark):
    tables = {
        "staged": create_df(
            spark,
            [(1, "a", 1), (2, None, 2), (3, "c", 3), (None, "d", 4)],
            "key int, text string, n int",
        ),
        "hub": create_df(spark, [(1,), (2,), (9,), (None,)], "id int"),
        "texts": create_df(
            spark,
            [(1, "a"), (1, "other"), (2, None), (3, None)],
            "key int, text string",
        ),
        "numbers": create_df(spark, [(1, 1), (2, 2), (3, 3), (3, 0)], "key int, n int"),
    }
    specs = [
        ReconciliationSpec("staged", "hub", "key", target_key="id"),
        ReconciliationSpec("staged", "texts", "key", ["text"]),
        ReconciliationSpec("staged", "numbers", "key", ["n"], current="n > 0"),
    ]
    report_df = reconcile(tables.get, specs)
    assert get_plan_text(report_df).count("Exchange hashpartitioning") == 1
    assert values(report_df) == [
        ("staged", "hub", 3, 1, 0, 2),
        ("staged", "numbers", 3, 0, 0, 0),
        ("staged", "texts", 3, 0, 2, 1),
    ]
