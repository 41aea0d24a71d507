"""Business classifications: customer segments, tiers and stock flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, when

from tillhouse.functions.measures import flag
from tillhouse.vocabulary import (
    CUSTOMER_SEGMENTS,
    LOW_STOCK_THRESHOLD,
    PERFORMANCE_TIERS,
    VALUE_TIERS,
)


def first_matching_label(labels: Sequence[str], conditions: Sequence[Column]) -> Column:
    """Return the label of the first true condition. The last label has no condition and is the default."""
    *conditional_labels, default_label = labels
    matches = [
        when(condition, label)
        for label, condition in zip(conditional_labels, conditions, strict=True)
    ]
    return coalesce(*matches, lit(default_label))


def customer_segment(
    recency_days: Column,
    frequency_quartile: Column,
    monetary_quartile: Column,
    *,
    recent_days: int = 30,
    at_risk_days: int = 180,
) -> Column:
    """Assign one of the six RFM segments. A null recency is neither recent nor at risk."""
    min_quartile = least(frequency_quartile, monetary_quartile)
    return first_matching_label(
        CUSTOMER_SEGMENTS,
        [
            min_quartile == 4,
            min_quartile == 3,
            recency_days <= recent_days,
            monetary_quartile == 4,
            recency_days > at_risk_days,
        ],
    )


def value_tier(amount: Column, *, high: int = 400, mid: int = 150) -> Column:
    """Assign a value tier to an order amount. Null amounts fall into the lowest tier."""
    return first_matching_label(
        VALUE_TIERS, [amount >= threshold for threshold in (high, mid)]
    )


def performance_tier(rank: Column) -> Column:
    """Assign a performance tier based on a product's rank within its category."""
    return first_matching_label(
        PERFORMANCE_TIERS, [rank <= max_rank for max_rank in (1, 3, 10)]
    )


def stock_flags(
    stock_level: Column, *, low_stock_threshold: int = LOW_STOCK_THRESHOLD
) -> dict[str, Column]:
    """Return the three stock flags by name. Zero is both out of stock and low stock; null sets no flags."""
    is_low = stock_level < low_stock_threshold
    return {
        "is_out_of_stock": flag(stock_level == 0),
        "is_low_stock": flag(is_low),
        "is_healthy_stock": flag(~is_low),
    }
