"""Streaming job that detects shops that have stopped receiving payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import seconds_between
from tillwise.operators.events import drop_null_timestamps, listed
from tillwise.plans.joins import prune_by_broadcast_or_bloom
from tillwise.plans.stages import cached
from tillwise.plans.timeline import merge_intervals
from tillwise.sources.versioned import TransactionId, Fold, VersionedTable
from tillwise.streaming.runner import StreamRunner

_ACTIVE_PERIODS_SCHEMA = (
    "shop_id bigint, first timestamp_ntz, last timestamp_ntz, resumed_at timestamp_ntz"
)


def detect_shop_inactivity(
    payments: DataFrame, shops: DataFrame, runner: StreamRunner, threshold: timedelta
) -> DataFrame:
    """Maintain an alert for each period longer than `threshold` in which a listed shop received no payments.

    The state holds one row per active period. Periods are re-merged only for shops in the batch, which lets late
    payments shorten, split or remove gaps. Every batch advances the duration of all open alerts, so they are stored
    separately from closed alerts and their duration is computed on read. A batch therefore writes only the alerts
    that are opened, closed or retracted.
    """
    periods_table = runner.store.table(
        "trading_spells",
        F.when(F.col("resumed_at").isNull(), "last").otherwise("earlier"),
    )
    closed_alerts_table = runner.store.table("closed_silences")
    open_alerts_table = runner.store.table("open_silences")

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        payment_intervals = batch.selectExpr(
            "shop_id", "time_stamp AS first", "time_stamp AS last"
        )
        candidates = prune_by_broadcast_or_bloom(
            periods_table.read(schema=_ACTIVE_PERIODS_SCHEMA).drop("copies"),
            batch,
            "shop_id",
        )
        old_periods = candidates.join(
            batch.select("shop_id").distinct(), "shop_id", "left_semi"
        )
        with cached(
            listed(
                merge_active_periods(
                    payment_intervals.union(old_periods.drop("resumed_at")), threshold
                ),
                shops,
            )
        ) as new_periods:
            # Write closed alerts first, because a replayed batch derives them from the pre-batch active periods.
            _write_changelog(
                closed_alerts_table,
                _find_closed_gaps(old_periods),
                _find_closed_gaps(new_periods),
                txn_id,
            )
            _write_changelog(periods_table, old_periods, new_periods, txn_id)
        last_activity = periods_table.read(["last"]).selectExpr(
            "shop_id", "last AS silent_from"
        )
        inactive_shops = last_activity.filter(
            seconds_between(F.col("silent_from"), _latest_event_time(periods_table))
            > threshold.total_seconds()
        )
        _write_changelog(
            open_alerts_table,
            open_alerts_table.read(schema=last_activity.schema).drop("copies"),
            inactive_shops,
            txn_id,
        )

    runner.run(
        "shop_silences",
        drop_null_timestamps(payments).filter("shop_id IS NOT NULL"),
        process_batch,
    )
    open_alerts = open_alerts_table.read().withColumn(
        "silent_hours", _hours_until(_latest_event_time(periods_table))
    )
    return (
        closed_alerts_table.read()
        .unionByName(open_alerts, allowMissingColumns=True)
        .drop("copies")
    )


def merge_active_periods(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each shop's (`first`, `last`) intervals into active periods, with the next one's start as `resumed_at`."""
    periods = merge_intervals(intervals, "shop_id", gap).selectExpr(
        "shop_id", "span_start AS first", "span_end AS last"
    )
    shop_window = Window.partitionBy("shop_id").orderBy("first")
    return periods.distinct().withColumn(
        "resumed_at", F.lead("first").over(shop_window)
    )


def _find_closed_gaps(periods: DataFrame) -> DataFrame:
    gaps = periods.filter("resumed_at IS NOT NULL").selectExpr(
        "shop_id", "last AS silent_from", "resumed_at"
    )
    return gaps.withColumn("silent_hours", _hours_until(F.col("resumed_at")))


def _hours_until(end_time: Column) -> Column:
    return F.floor(seconds_between(F.col("silent_from"), end_time) / 3600).cast(
        "bigint"
    )


def _latest_event_time(periods_table: VersionedTable) -> Column:
    return periods_table.read(["last"]).agg(F.max("last")).scalar()


def _write_changelog(
    table: VersionedTable,
    old_rows: DataFrame,
    new_rows: DataFrame,
    txn_id: TransactionId,
) -> None:
    """Replace `old_rows` with `new_rows`, writing only the changes. Deleted rows are retracted with `copies` = -1."""
    row_agg = Fold.by("sum", new_rows.columns, "copies", alive="copies <> 0")
    deltas = new_rows.selectExpr("*", "1L AS copies").unionByName(
        old_rows.selectExpr("*", "-1L AS copies")
    )
    table.merge(row_agg(deltas), row_agg, txn_id)
