"""Payer analytics jobs covering retention, payment frequency and customer value."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import activity, payers
from tillwise.sources.marketplace import Marketplace, Source


def payer_cohort_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build a retention matrix for monthly cohorts of first-time payers in each food category."""
    data = Marketplace.open(spark, source)
    return payers.build_cohort_matrix(data.payments, data.shops)


def shop_payer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each shop's monthly payers by origin and count churned payers."""
    data = Marketplace.open(spark, source)
    return payers.compute_payer_flows(data.payments, data.shops)


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact marketplace-wide daily, weekly and monthly active user counts for every date."""
    data = Marketplace.open(spark, source)
    return activity.count_rolling_active_users(data.payments, data.views)


def repeat_payment_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count each shop's repeat payers and the days until they pay again."""
    data = Marketplace.open(spark, source)
    return payers.compute_repeat_intervals(data.payments, data.shops)


def payer_survival(
    spark: SparkSession, source: Source, *, quiet_days: int = 60
) -> DataFrame:
    """Estimate payer lifetime at a shop by food category, treating still-active payers as right-censored."""
    data = Marketplace.open(spark, source)
    return payers.estimate_survival(data.payments, data.shops, quiet_days)


def favourite_shop_switches(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each shop's retention as a user's favourite and find the competitor users switch to most often."""
    data = Marketplace.open(spark, source)
    return payers.count_favourite_switches(data.payments, data.shops)


def payer_value_segments(
    spark: SparkSession, source: Source, *, grades: int = 5
) -> DataFrame:
    """Score each payer on recency, frequency and monetary value (RFM) for campaign targeting."""
    data = Marketplace.open(spark, source)
    return payers.compute_rfm_segments(data.payments, data.shops, grades)
