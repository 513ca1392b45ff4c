"""Streaming jobs for user behavior: view-to-payment attribution, sessionization and viewer retention."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import (
    is_in_date_range,
    event_date,
    time_bucket,
    week_number,
)
from tillwise.functions.measures import sum_columns
from tillwise.operators.browsing import attribute_payments
from tillwise.operators.events import (
    union_with_indicators,
    drop_null_timestamps,
    drop_null_keys,
    listed,
)
from tillwise.operators.retention import with_retention_rates
from tillwise.plans.joins import lookup, prune_by_broadcast_or_bloom
from tillwise.plans.stages import cached
from tillwise.plans.timeline import merge_intervals
from tillwise.sources.versioned import TransactionId, Fold
from tillwise.streaming.runner import StreamRunner

# Partition for the few sessions that cross or come within the session gap of a week boundary.
_WEEK_BOUNDARY_PARTITION = "turn"


def attributed_payments(
    payments: DataFrame, views: DataFrame, runner: StreamRunner, within: timedelta
) -> DataFrame:
    """Incrementally attribute each distinct payment to its preceding views, including late-arriving views.

    Each micro-batch is attributed together with the stored events close to it in event time. Additional views can
    only increase a payment's metrics, so merging with max keeps the most complete result.
    """
    events_table = runner.store.timeline("attribution_events")
    attribution_table = runner.store.timeline("attributed_payments", "pay_time")
    event_time = F.col("time_stamp")
    payment_agg = Fold.by(
        "max", ["user_id", "shop_id", "pay_time"], "views_before", "last_view_time"
    )

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        search_times = batch.withColumn(
            "time_stamp",
            F.explode(
                F.array(event_time - within * 2, event_time, event_time + within * 2)
            ),
        )
        bucket = time_bucket(event_time, within)
        bucket_keys = batch.select(
            "user_id",
            "shop_id",
            F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot"),
        ).distinct()
        candidate_events = prune_by_broadcast_or_bloom(
            events_table.read_around(search_times), batch, ["user_id", "shop_id"]
        )
        nearby_events = candidate_events.withColumn("slot", bucket).join(
            bucket_keys, bucket_keys.columns, "left_semi"
        )
        attributions = attribute_payments(
            batch.unionByName(nearby_events.drop("slot")), within
        )
        attribution_table.merge(attributions, payment_agg, txn_id)
        events_table.append(batch.distinct(), txn_id)

    runner.run(
        "attributed_payments",
        drop_null_keys(union_with_indicators(payments, views)),
        process_batch,
    )
    return attribution_table.read()


def browsing_sessions(
    views: DataFrame, runner: StreamRunner, gap: timedelta
) -> DataFrame:
    """Incrementally group each user's views into sessions, with consecutive views at most `gap` apart.

    A late view may merge two sessions. A second table stores view counts per session and shop, so distinct shop
    counts stay exact after a merge. Each batch writes only deltas, retracting superseded sessions with negative counts.
    """
    session_shops_table = runner.store.table(
        "session_shops", _session_partition("first", "last", gap)
    )
    sessions_table = runner.store.table(
        "browsing_sessions", _session_partition("session_start", "session_end", gap)
    )
    session_shop_agg = Fold.by(
        "sum", ["user_id", "first", "last", "shop_id"], "views", alive="views <> 0"
    )
    session_agg = Fold.by(
        "sum",
        ["user_id", "session_start", "session_end"],
        "views",
        "shops",
        alive="views <> 0",
    )

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        new_views = batch.selectExpr(
            "user_id",
            "time_stamp AS first",
            "time_stamp AS last",
            "shop_id",
            "1L AS views",
        )
        has_history = session_shops_table.exists()
        weeks = (
            [str(week) for (week,) in batch.select(week_number()).distinct().collect()]
            if has_history
            else []
        )
        candidates = prune_by_broadcast_or_bloom(
            session_shops_table.read(
                [_WEEK_BOUNDARY_PARTITION, *weeks], new_views.schema
            ),
            batch,
            "user_id",
        )
        existing_sessions = lookup(
            candidates, batch.select("user_id").distinct(), "user_id"
        )
        with cached(
            _build_partial_sessions(new_views, existing_sessions, gap)
        ) as partial_sessions:
            # Materialize the cache first; otherwise each consumer below launches its own job to populate it.
            partial_sessions.count()
            merged_sessions = _merge_sessions(partial_sessions, gap)
            retractions = (
                partial_sessions.filter("is_stored")
                .select(merged_sessions.columns)
                .withColumn("views", -F.col("views"))
            )
            with cached(
                merged_sessions.union(retractions) if has_history else merged_sessions
            ) as deltas:
                shop_delta_expr = (
                    "IF(shop_id IS NULL, 0L, bigint(sign(views))) AS shops"
                )
                session_deltas = deltas.selectExpr(
                    "user_id",
                    "first AS session_start",
                    "last AS session_end",
                    "views",
                    shop_delta_expr,
                )
                # Write session_shops last, because a replayed batch must read its pre-batch state.
                sessions_table.merge(session_agg(session_deltas), session_agg, txn_id)
                session_shops_table.merge(
                    session_shop_agg(deltas) if has_history else deltas,
                    session_shop_agg,
                    txn_id,
                )

    runner.run(
        "browsing_sessions",
        drop_null_timestamps(views).filter("user_id IS NOT NULL"),
        process_batch,
    )
    return sessions_table.read()


def _session_partition(start_col: str, end_col: str, gap: timedelta) -> Column:
    """Return the session's week, or the boundary partition if a view from another week could extend it."""
    earliest_week = week_number(F.col(start_col) - gap)
    latest_week = week_number(F.col(end_col) + gap)
    return F.when(earliest_week == latest_week, earliest_week.cast("string")).otherwise(
        _WEEK_BOUNDARY_PARTITION
    )


def _build_partial_sessions(
    new_views: DataFrame, existing_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Pre-aggregate new views by user, shop and `gap`-sized time bucket, then union with the existing session rows.

    The result is repartitioned by user and bucket, the grouping and join keys used by `_merge_sessions`.
    """
    bucket = time_bucket(F.col("first"), gap)
    aggregated_views = new_views.groupBy("user_id", bucket, "shop_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_columns("views"),
    )
    new_sessions = aggregated_views.selectExpr(*new_views.columns, "false AS is_stored")
    return new_sessions.unionByName(
        existing_sessions.selectExpr("*", "true AS is_stored")
    ).repartition("user_id", bucket)


def _merge_sessions(parts: DataFrame, gap: timedelta) -> DataFrame:
    # Rows of zero-duration sessions already have the correct bounds, so exclude those intervals from the join.
    intervals = merge_intervals(parts, "user_id", gap).filter("span_start < span_end")
    bounds = [
        F.coalesce("span_start", "first").alias("first"),
        F.coalesce("span_end", "last").alias("last"),
    ]
    return (
        parts.withColumn("slot", time_bucket(F.col("first"), gap))
        .join(intervals, ["user_id", "slot"], "left")
        .groupBy("user_id", *bounds, "shop_id")
        .agg(*sum_columns("views"))
    )


def viewer_retention(
    views: DataFrame,
    shops: DataFrame,
    runner: StreamRunner,
    base_day: date,
    last_day: date,
) -> DataFrame:
    """Incrementally compute retention through `last_day` for each listed shop's cohort of `base_day` viewers.

    Visits in the period are deduplicated by (shop, user, date). Each is counted exactly once, in the first batch
    where both it and the user's base-day visit are available. Only batches that add cohort members need to scan
    the other dates, and rows are written only for shops whose counts increase.
    """
    visits_table = runner.store.table("retention_visits", F.col("event_date"))
    retention_table = runner.store.table("viewer_retention")
    join_keys = ["user_id", "shop_id"]
    max_exprs = [f"max({name}) AS {name}" for name in ("base_users", "retained_users")]
    daily_agg = Fold(
        ["shop_id", "view_date"],
        [*max_exprs, "100 * max(retained_users) / max(base_users) AS retention_pct"],
    )

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        def read_visits(dates: list[str] | None, keys_df: DataFrame) -> DataFrame:
            return prune_by_broadcast_or_bloom(
                visits_table.read(dates, batch.schema), keys_df, join_keys
            )

        batch_dates = [
            str(day) for (day,) in batch.select("event_date").distinct().collect()
        ]
        with cached(
            batch.distinct().join(
                read_visits(batch_dates, batch), batch.columns, "left_anti"
            )
        ) as new_visits:
            new_cohort_members = new_visits.filter(F.col("event_date") == base_day)
            cohort_visits = new_visits.join(
                read_visits([str(base_day)], new_visits).unionByName(
                    new_cohort_members
                ),
                join_keys,
                "left_semi",
            )
            if not new_cohort_members.isEmpty():
                cohort_visits = cohort_visits.unionByName(
                    read_visits(None, new_cohort_members).join(
                        new_cohort_members, join_keys, "left_semi"
                    )
                )
            counts = cohort_visits.groupBy("shop_id", "event_date").agg(
                F.count("*").alias("retained_users")
            )
            if retention_table.exists():
                existing_counts = prune_by_broadcast_or_bloom(
                    retention_table.read(), new_visits, "shop_id"
                ).join(counts, "shop_id", "left_semi")
                counts = counts.union(
                    existing_counts.select("shop_id", "view_date", "retained_users")
                )
            totals = listed(
                counts.groupBy("shop_id", "event_date").agg(
                    *sum_columns("retained_users")
                ),
                shops,
            )
            rates = with_retention_rates(totals, base_day).withColumnRenamed(
                "event_date", "view_date"
            )
            retention_table.merge(rates, daily_agg, txn_id)
            visits_table.append(new_visits, txn_id)

    period_views = drop_null_keys(views).filter(is_in_date_range(base_day, last_day))
    runner.run(
        "viewer_retention",
        period_views.select(*join_keys, event_date().alias("event_date")),
        process_batch,
    )
    return retention_table.read()
