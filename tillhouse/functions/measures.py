"""Flags, sums, means and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, try_divide, when

MONEY_TYPE = "decimal(20,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def as_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all published totals."""
    return amount.cast(MONEY_TYPE)


def as_money_or_zero(amount: Column) -> Column:
    """Cast an amount to the money type, replacing null with 0."""
    return as_money(coalesce(amount, lit(0)))


def sum_as_decimal(column: str) -> Column:
    """Sum a bigint column as a decimal, so that an outlier cannot cause an overflow and fail the report."""
    return F.sum(col(column).cast("decimal(28,0)"))


def exact_mean(values: Column) -> Column:
    """Compute an unrounded mean. For decimal inputs, the result is independent of row order."""
    return try_divide(F.sum(values).cast("double"), count(values))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half away from zero to two decimal places.

    The result is null if `denominator` is 0 or the percentage overflows.

    Decimal division itself rounds, and double rounding can turn 0.0049999996 into 0.01. To avoid this,
    the quotient is first truncated to three decimal places using exact arithmetic.
    """
    divisor = nullif(denominator.cast("decimal(38,2)"), lit(0))
    scaled = numerator.cast("decimal(28,2)") * 100_000
    thousandths = (scaled - scaled % divisor) / divisor
    return (thousandths / 1000).try_cast("decimal(20,2)")
