"""Approximate aggregation and sampling jobs that trade a small, bounded error for much lower cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.measures import sum_columns
from tillwise.operators import sketches
from tillwise.operators.events import union_with_indicators
from tillwise.plans.stages import run_concurrently
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store


def approx_spend_per_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct payers and spend per payer for each shop without shuffling user ids."""
    data = Marketplace.open(spark, source)
    return sketches.estimate_spend_per_payer(data.payments, data.shops)


def approx_viewer_rollup(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Publish `daily_viewer_sketches` and estimate each category's reach over any period from the sketches alone."""
    data = Marketplace.open(spark, source)
    daily_sketches = sketches.daily_viewer_sketches(data.views, data.shops)
    return sketches.estimate_viewer_reach(
        open_store(spark, target).publish("daily_viewer_sketches", daily_sketches)
    )


def approx_monthly_retention(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Publish `monthly_viewer_sketches` and estimate each shop's next-month retention from the sketches alone."""
    data = Marketplace.open(spark, source)
    monthly_sketches = sketches.build_monthly_viewer_sketches(data.views, data.shops)
    return sketches.estimate_monthly_retention(
        open_store(spark, target).publish("monthly_viewer_sketches", monthly_sketches)
    )


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of spend per user-shop pair for each food category."""
    data = Marketplace.open(spark, source)
    return sketches.estimate_spend_quantiles(data.payments, data.shops, percentiles)


def approx_most_viewed(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.005,
    max_error: float = 0.001
) -> DataFrame:
    """Find shops with a large share of a month's views (heavy hitters) without counting every shop."""
    return sketches.find_heavy_hitters(
        Marketplace.open(spark, source).views, min_share, max_error
    )


def user_panel_sample(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    share: float = 0.1,
    seed: int = 0
) -> DataFrame:
    """Publish `panel_payments` and `panel_views` with the full event history of a deterministic user sample."""
    data = Marketplace.open(spark, source)
    store = open_store(spark, target)
    tables = {"panel_payments": data.loaded_payments, "panel_views": data.loaded_views}

    def publish_sample(name: str) -> DataFrame:
        return store.publish(
            name, sketches.sample_events_by_user(tables[name], share, seed)
        )

    return (
        union_with_indicators(*run_concurrently(spark, publish_sample, tables))
        .groupBy("user_id")
        .agg(*sum_columns("payments", "views"))
    )
