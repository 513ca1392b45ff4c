"""Approximate aggregations using mergeable, bounded-size sketches, for when exact distinct counts are too expensive.

Each task shuffles at most one sketch per group, regardless of the group's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import (
    explode_grains,
    event_date,
    month_start,
    period_starts,
)
from tillwise.functions.measures import turnover, unit_hash
from tillwise.operators.events import drop_null_timestamps, drop_null_keys, listed
from tillwise.operators.spend import compute_user_spend

# Distinct-count sketches use 2^12 buckets, for a standard error of 1.6%. Small sets are counted exactly.
_HLL_LG_CONFIG_K = 12
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# The count error of a frequent-items sketch is at most this factor * row count / tracked items.
_COUNTER_ERROR = 3.5


def estimate_spend_per_payer(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Return exact `payments` and HyperLogLog estimates of payers and spend per payer for each listed shop."""
    payers_estimate = F.least(
        _estimate_distinct_count(F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)),
        F.count("user_id"),
    )
    counts = payments.groupBy("shop_id").agg(
        F.count("*").alias("payments"), payers_estimate.alias("payers_estimate")
    )
    return listed(counts, shops, "per_pay").select(
        *counts.columns,
        F.try_divide(turnover(), "payers_estimate").alias("spend_estimate")
    )


def daily_viewer_sketches(views: DataFrame, shops: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of `viewers` per category and `event_date`, with exact `views` by known users."""
    per_shop = (
        drop_null_keys(views)
        .groupBy("shop_id", event_date().alias("event_date"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("viewers"),
        )
    )
    return (
        listed(per_shop, shops, "cate_3_code")
        .groupBy("cate_3_code", "event_date")
        .agg(F.sum("views").alias("views"), F.hll_union_agg("viewers").alias("viewers"))
    )


def estimate_viewer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time viewers per category from `daily_viewer_sketches` output."""
    periods = period_starts("event_date") | {"all": F.lit(None).cast("date")}
    return (
        sketches.select("*", explode_grains(periods, "period_start"))
        .groupBy("cate_3_code", "grain", "period_start")
        .agg(
            F.sum("views").alias("views"),
            _estimate_distinct_count(F.hll_union_agg("viewers")).alias(
                "viewers_estimate"
            ),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return a HyperLogLog cardinality estimate that is independent of insertion order.

    A sketch also maintains an order-dependent running estimate, which the self-union discards.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_monthly_viewer_sketches(views: DataFrame, shops: DataFrame) -> DataFrame:
    """Build a theta sketch of `viewers` per listed shop and month. Unlike HyperLogLog, it supports intersection."""
    by_shop_month = drop_null_keys(views).groupBy(
        "shop_id", month_start().alias("month_start")
    )
    return listed(
        by_shop_month.agg(
            F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("viewers")
        ),
        shops,
    )


def estimate_monthly_retention(sketches: DataFrame) -> DataFrame:
    """Estimate how many of each month's viewers return the next month from `build_monthly_viewer_sketches` output."""
    next_sketch = F.lead(F.struct("month_start", "viewers")).over(
        Window.partitionBy("shop_id").orderBy("month_start")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("viewers", "following.viewers")
    )
    estimates = sketches.withColumn("following", next_sketch).select(
        "shop_id",
        "month_start",
        F.theta_sketch_estimate("viewers").alias("viewers_estimate"),
        F.when(
            F.col("following.month_start") == F.add_months("month_start", 1),
            intersection_size,
        )
        .otherwise(0)
        .alias("both"),
    )
    retained = F.least("both", "viewers_estimate")
    return estimates.withColumns(
        {
            "retained_estimate": retained,
            "retention_estimate": F.try_divide(retained, "viewers_estimate"),
        }
    ).drop("both")


def estimate_spend_quantiles(
    payments: DataFrame, shops: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of spend per user-shop pair for each category, excluding unpriced shops."""
    user_spend = compute_user_spend(
        payments, shops.filter("per_pay IS NOT NULL"), "cate_3_code"
    )
    quantiles = F.percentile_approx(
        "spend", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    summary = user_spend.groupBy("cate_3_code").agg(
        F.count("*").alias("pairs"), quantiles.alias("values")
    )
    return summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct")
    ).selectExpr("cate_3_code", "pct", "pairs", "values[at] AS spend_estimate")


def find_heavy_hitters(
    views: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find shops with at least `min_share` of each month's views, using a frequent-items sketch.

    The count error is below `max_error / 2` as a share of monthly views. There are therefore no false negatives,
    and no shop is reported whose share is `max_error` or more below `min_share`.
    """
    share_threshold = min_share - max_error / 2
    top_k = int(1 / (min_share - max_error)) + 1
    tracked_items = int(2 * _COUNTER_ERROR / max_error) + 1
    top_shops = F.call_function(
        "approx_top_k", F.col("shop_id"), F.lit(top_k), F.lit(max(top_k, tracked_items))
    )
    monthly_summary = (
        drop_null_timestamps(views)
        .filter("shop_id IS NOT NULL")
        .groupBy(month_start().alias("month_start"))
        .agg(F.count("*").alias("month_views"), top_shops.alias("leaders"))
    )
    return (
        monthly_summary.select(
            "month_start",
            "month_views",
            F.inline("leaders").alias("shop_id", "views_estimate"),
        )
        .filter(F.col("views_estimate") >= F.col("month_views") * share_threshold)
        .select("month_start", "shop_id", "month_views", "views_estimate")
    )


def sample_events_by_user(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all events for a hash-sampled `fraction` of users. Membership depends only on user id and `seed`."""
    return events.filter(
        F.col("user_id").isNotNull() & (unit_hash("user_id", seed) < fraction)
    )
