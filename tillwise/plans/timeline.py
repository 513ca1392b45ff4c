"""Time-ordered window operations that spread each key's events across many tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import time_bucket
from tillwise.plans.joins import get_shuffle_partitions

# Slice duration as a multiple of the lookback. One in this many events is copied into a second slice.
_LOOKBACKS_PER_SLICE = 8
# Cap on slice duration, unless the lookback is longer. Limits how many of a hot key's events go to one task.
_MAX_SLICE_DURATION = timedelta(days=1)


def assign_time_slices(
    events: DataFrame,
    lookback: timedelta,
    max_duration: timedelta = _MAX_SLICE_DURATION,
) -> DataFrame:
    """Assign events to time slices, so that a window over (key, `slice`) includes all events within `lookback`.

    With a positive lookback, events near the end of a slice are copied into the next slice. With a negative one,
    events near the start are copied into the previous slice for lookahead. Filter on `is_own` after applying
    the window to drop the copies.

    The closer the lookback is to `max_duration`, the more events are copied; at that length, all of them are.
    """
    duration = max(
        abs(lookback), min(abs(lookback) * _LOOKBACKS_PER_SLICE, max_duration)
    )
    event_time = F.col("time_stamp")
    slices = F.sequence(
        time_bucket(event_time, duration), time_bucket(event_time + lookback, duration)
    )
    exploded = events.select("*", F.posexplode(slices).alias("is_own", "slice"))
    return exploded.withColumn("is_own", F.col("is_own") == 0)


def with_previous_event(
    events: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    lookback: timedelta,
) -> DataFrame:
    """Add `previous`: the timestamp and `tiebreakers` of the key's preceding event, if it is within `lookback`."""
    order_by = ["time_stamp", *tiebreakers]
    previous = F.lag(F.struct(*order_by)).over(
        Window.partitionBy(*keys, "slice").orderBy(*order_by)
    )
    within_lookback = F.col("time_stamp") - F.col("previous.time_stamp") <= lookback
    lagged = (
        assign_time_slices(events, lookback)
        .withColumn("previous", previous)
        .filter("is_own")
    )
    return lagged.select(
        *events.columns, F.when(within_lookback, F.col("previous")).alias("previous")
    )


def aggregate_preceding(
    agg_expr: str, keys: Sequence[str], min_age: timedelta = timedelta(0)
) -> Column:
    """Apply the SQL aggregate `agg_expr` to the key's events in the same slice that are at least `min_age` older.

    Expects the output of `assign_time_slices`. The frame is expanding, so unlike a sliding frame its cost per row
    does not depend on event density.
    """
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {min_age // timedelta.resolution} MICROSECONDS PRECEDING"
    return F.expr(
        f"{agg_expr} OVER (PARTITION BY {', '.join(keys)}, slice ORDER BY time_stamp {frame})"
    )


def merge_intervals(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's intervals (`first`, `last`) into spans wherever they are at most `max_gap` apart.

    Intervals that start in the same slot of length `max_gap` always merge, so they are pre-aggregated, leaving at
    most one row per slot to sort for each key. Returns `span_start` and `span_end` for each key and `slot`.
    """
    slots = intervals.groupBy(
        key, time_bucket(F.col("first"), max_gap).alias("slot")
    ).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    key_window = Window.partitionBy(key).orderBy("slot")
    within_gap = (
        F.col("first")
        - F.max("last").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        <= max_gap
    )
    return (
        slots.withColumn("opens_at", F.when(within_gap, None).otherwise(F.col("first")))
        .withColumn("span_start", F.max("opens_at").over(key_window))
        .select(
            key,
            "slot",
            "span_start",
            F.max("last").over(Window.partitionBy(key, "span_start")).alias("span_end"),
        )
    )


def repeat_rows(
    rows: DataFrame, num_repeats: Column, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row `num_repeats` times, numbered from 1 in `index_col`. Large counts are chunked across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col("_times"), F.lit(chunk))
    chunks = (
        rows.withColumn("_times", num_repeats)
        .filter("_times > 0")
        .withColumn("_start", F.explode(chunk_starts))
    )
    # An explicit partition count stops AQE from coalescing the chunks, which look small before the explode.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows), *rows.columns, "_start"
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + (chunk - 1), F.col("_times"))
    )
    return repartitioned.select(*rows.columns, F.explode(indices).alias(index_col))
