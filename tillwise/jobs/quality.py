"""Data quality jobs that audit and clean ingested events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.defaults import OCTOBER_FIRST, OCTOBER_LAST
from tillwise.operators import quality
from tillwise.plans.stages import materialize, run_concurrently
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store


def input_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each daily load for rows that the reports would silently drop or miscount."""
    data = Marketplace.open(spark, source)
    return quality.audit_loads(data.loaded_payments, data.loaded_views, data.shops)


def unlisted_shop_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find shops that have events but are missing from the shop list, and therefore from every report."""
    data = Marketplace.open(spark, source)
    return quality.find_unlisted_shops(
        data.payments, data.views, data.shops, data.shop_changes
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile event arrival delays in days to show how long a daily report must accept late data."""
    data = Marketplace.open(spark, source)
    return quality.compute_arrival_delays(data.loaded_payments, data.loaded_views)


def october_restatement(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = OCTOBER_FIRST,
    last_day: date = OCTOBER_LAST
) -> DataFrame:
    """Return the daily counts in a closed period that late-arriving rows have since changed."""
    data = Marketplace.open(spark, source).during(first_day, last_day)
    return quality.find_restated_counts(
        data.loaded_payments, data.loaded_views, data.shops, first_day, last_day
    )


def double_payment_removal(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    within_seconds: int = 60
) -> DataFrame:
    """Split payments into `kept_payments` and `double_payments`, and report the impact of duplicates per shop."""
    data = Marketplace.open(spark, source)
    store = open_store(spark, target)
    flagged = materialize(
        quality.flag_double_payments(
            data.loaded_payments, timedelta(seconds=within_seconds)
        )
    )
    tables = zip(
        ("kept_payments", "double_payments"),
        quality.split_double_payments(data.loaded_payments, flagged),
    )
    deduplicated, duplicates = run_concurrently(
        spark, lambda table: store.publish(*table), tables
    )
    return quality.summarize_double_payments(deduplicated, duplicates, data.shops)
