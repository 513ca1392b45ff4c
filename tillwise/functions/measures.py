"""Marketplace metric expressions. A null operand or zero divisor yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The popularity index is a weighted sum of the rating, normalized by the maximum rating, and the spend ratio.
MAX_SCORE = 5
SCORE_WEIGHT = 0.7
SPEND_WEIGHT = 0.3


def turnover(payment_count: Column | str = "payments") -> Column:
    """Compute turnover as the shop's price per visit times the payment count, since payments have no amount."""
    return F.col("per_pay") * (
        F.col(payment_count) if isinstance(payment_count, str) else payment_count
    )


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero. Decimal arithmetic ensures that 23/40 rounds to 0.58."""
    ratio = F.try_divide(
        numerator.cast("decimal(24,4)"), denominator.cast("decimal(10,0)")
    )
    return F.round(ratio, scale).cast("double")


def popularity_index(
    score_weight: Column | float = SCORE_WEIGHT,
    spend_weight: Column | float = SPEND_WEIGHT,
) -> Column:
    """Compute the unrounded popularity index from the `score`, `avg_spend` and `max_spend` columns."""
    return (F.col("score") / MAX_SCORE) * score_weight + F.try_divide(
        "avg_spend", "max_spend"
    ) * spend_weight


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a percentage string for dashboards, such as '75.0%'."""
    return F.concat(
        (F.try_divide(numerator, denominator) * 100).cast("string"), F.lit("%")
    )


def unit_hash(key: Column | str, seed: int) -> Column:
    """Hash `key` and `seed` to a deterministic pseudorandom value in [0, 1]."""
    return F.xxhash64(key, F.lit(seed).cast("bigint")) / 2.0**64 + 0.5
