"""Test basket affinity against a brute-force count of item pairs."""

from collections import Counter
from itertools import combinations

from tests.builders import create_df, values
from tillhouse.stores.baskets import compute_basket_affinity


def test_large_baskets_are_not_truncated(spark):
    baskets = [
        range(400),
        range(100, 380),
        range(350, 450),
        [1, 2],
        [1, 2, 999],
        [999],
        [449, 999],
    ]
    rows = [
        (ticket, item) for ticket, items in enumerate(baskets) for item in items
    ] * 2 + [(None, 1), (77, None)]
    actual = compute_basket_affinity(
        create_df(spark, rows, "ss_ticket_number long, ss_item_sk long")
    )

    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count, count / len(baskets))
        for pair, count in pair_counts.items()
        if count > 1
    )
    assert values(actual, "item_a", "item_b", "pair_tickets", "support") == expected
