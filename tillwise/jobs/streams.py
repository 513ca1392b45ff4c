"""Streaming jobs. Each reads a directory of event files and writes its tables and checkpoint to a target directory.

A job restarted with the same target resumes from its checkpoint. It stops after processing all available files and
returns its main table, unless `poll_seconds` is set, in which case it keeps polling for new files.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.parsing import city_number
from tillwise.jobs.defaults import OCTOBER_FIRST, OCTOBER_LAST
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store
from tillwise.sources.schemas import EVENT_LINES, EVENTS, LOADED_EVENTS
from tillwise.sources.stores import FolderStore
from tillwise.streaming import ingest, journeys, silences, totals
from tillwise.streaming.runner import StreamRunner


def _open(
    spark: SparkSession,
    source: Source,
    target: Address | None,
    poll_seconds: int | None,
) -> tuple[Marketplace, StreamRunner]:
    return Marketplace.open(spark, source), StreamRunner(
        open_store(spark, target, FolderStore), poll_seconds
    )


def stream_ingest_lines(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Parse incoming text lines into typed events, quarantine malformed lines, and track counts per file."""
    data, runner = _open(spark, source, target, poll_seconds)
    return ingest.ingest_lines(data.stream("event_lines", EVENT_LINES), runner)


def stream_unique_payments(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate the stream so each payment is emitted exactly once, even when producers resend rows."""
    data, runner = _open(spark, source, target, poll_seconds)
    return ingest.deduplicate_payments(data.stream("user_pay", LOADED_EVENTS), runner)


def stream_turnover_top_ten(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    n: int = 10,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the top `n` shops by turnover per trading day as payments arrive."""
    data, runner = _open(spark, source, target, poll_seconds)
    return totals.turnover_leaders(
        data.stream("user_pay", EVENTS), data.shops, runner, n
    )


def stream_daily_views(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    late_after_days: int = 3,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update daily view counts per shop, separating out views that arrive too late for the daily report."""
    data, runner = _open(spark, source, target, poll_seconds)
    return totals.update_daily_views(
        data.stream("user_view", LOADED_EVENTS), data.shops, runner, late_after_days
    )


def stream_city_turnover_windows(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each city's payments and turnover over sliding windows for monitoring."""
    data, runner = _open(spark, source, target, poll_seconds)
    shops = data.shops.withColumn("city_number", city_number())
    window_duration = timedelta(minutes=window_minutes)
    slide_duration = timedelta(minutes=slide_minutes)
    return totals.update_city_windows(
        data.stream("user_pay", EVENTS), shops, runner, window_duration, slide_duration
    )


def stream_payment_attribution(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    within_minutes: int = 60,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Attribute each incoming payment to the payer's last view of that shop within the lookback window."""
    data, runner = _open(spark, source, target, poll_seconds)
    payments = data.stream("user_pay", EVENTS)
    views = data.stream("user_view", EVENTS)
    return journeys.attributed_payments(
        payments, views, runner, timedelta(minutes=within_minutes)
    )


def stream_browsing_sessions(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    gap_minutes: int = 30,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Group each user's incoming page views into browsing sessions."""
    data, runner = _open(spark, source, target, poll_seconds)
    return journeys.browsing_sessions(
        data.stream("user_view", EVENTS), runner, timedelta(minutes=gap_minutes)
    )


def stream_viewer_retention(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    base_day: date = OCTOBER_FIRST,
    last_day: date = OCTOBER_LAST,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update daily retention for each shop's cohort of `base_day` viewers."""
    data, runner = _open(spark, source, target, poll_seconds)
    return journeys.viewer_retention(
        data.stream("user_view", EVENTS), data.shops, runner, base_day, last_day
    )


def stream_shop_silences(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    silent_hours: int = 168,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise an alert when a previously active shop stops receiving payments, and resolve it when they resume."""
    data, runner = _open(spark, source, target, poll_seconds)
    return silences.detect_shop_inactivity(
        data.stream("user_pay", EVENTS),
        data.shops,
        runner,
        timedelta(hours=silent_hours),
    )
