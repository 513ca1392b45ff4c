"""Streaming aggregations: the turnover leaderboard, daily views and sliding-window totals per city."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date
from tillwise.functions.measures import sum_or_zero, turnover
from tillwise.operators.events import drop_null_timestamps, listed
from tillwise.operators.turnover import daily_turnover_of_totals
from tillwise.plans.joins import lookup, lookup_preaggregated
from tillwise.plans.ranking import ranking_order, top_n
from tillwise.sources.versioned import TransactionId, Fold
from tillwise.streaming.runner import StreamRunner


def turnover_leaders(
    payments: DataFrame, shops: DataFrame, runner: StreamRunner, n: int
) -> DataFrame:
    """Overwrite the leaderboard after each batch with the top `n` shops by turnover per trading day.

    The state holds each shop's payment count and distinct payment dates. A batch updates state only for its own
    shops and emits their payment and active-day counts. The ranking is recomputed from all shops' totals, since
    any current leader may be overtaken.
    """
    totals_table = runner.store.table("shop_totals")
    leaderboard_table = runner.store.table("turnover_leaders")

    def process_batch(updated_totals: DataFrame, txn_id: TransactionId) -> None:
        totals_table.merge(
            updated_totals.hint("rebalance"),
            Fold.by("max", ["shop_id"], "events", "active_days"),
            txn_id,
        )
        averages = daily_turnover_of_totals(totals_table.read(), shops, digits=2)
        ranked = top_n(averages, ranking_order("daily_turnover"), n).selectExpr(
            "place", "shop_id", "turnover", "active_days AS pay_days", "daily_turnover"
        )
        leaderboard_table.replace(ranked, delivery=txn_id)

    active_days = (
        F.size(F.collect_set(event_date())).cast("bigint").alias("active_days")
    )
    shop_totals = payments.groupBy("shop_id").agg(
        F.count("*").alias("events"), active_days
    )
    runner.run_stateful("turnover_leaders", shop_totals, process_batch, "update")
    return leaderboard_table.read()


def update_daily_views(
    views: DataFrame, shops: DataFrame, runner: StreamRunner, late_after_days: int
) -> DataFrame:
    """Maintain view counts per listed shop and date. Late-arriving rows are counted and stored separately."""
    counts_table = runner.store.timeline("daily_views", "view_date")
    late_views_table = runner.store.timeline("late_views", "load_date")
    is_late = F.datediff("load_date", event_date()) > late_after_days

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        batch_counts = batch.groupBy("shop_id", event_date().alias("view_date")).agg(
            F.count_if(~is_late).alias("views"), F.count_if(is_late).alias("late_views")
        )
        counts_table.merge(
            listed(batch_counts, shops),
            Fold.by("sum", ["shop_id", "view_date"], "views", "late_views"),
            txn_id,
        )
        # Add the input partition ID so that duplicate rows do not all get the same salt.
        late_views = batch.filter(is_late).withColumn("read_by", F.spark_partition_id())
        late_views_table.append(
            lookup(late_views, shops.select("shop_id"), "shop_id").select(
                batch.columns
            ),
            txn_id,
        )

    runner.run("daily_views", drop_null_timestamps(views), process_batch)
    return counts_table.read()


def update_city_windows(
    payments: DataFrame,
    shops: DataFrame,
    runner: StreamRunner,
    window_duration: timedelta,
    slide_duration: timedelta,
) -> DataFrame:
    """Maintain sliding-window payment counts and turnover for each `city_number` in `shops`.

    Payments are pre-aggregated by city and slide interval, so only the sums are replicated across overlapping windows.
    """
    if window_duration % slide_duration:
        raise ValueError("a window must be a whole number of slides long")
    windows_table = runner.store.timeline("city_turnover_windows", "window_start")
    window_agg = Fold.by(
        "sum", ["city_number", "window_start", "window_end"], "payments", "turnover"
    )
    window_interval, slide_interval = (
        f"{int(duration.total_seconds())} seconds"
        for duration in (window_duration, slide_duration)
    )
    slide_start = F.window("time_stamp", slide_interval).start

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        bucketed_payments = batch.select(
            "shop_id", slide_start.alias("slide"), F.lit(1).alias("paid")
        )
        city_totals = (
            lookup_preaggregated(
                bucketed_payments,
                shops.select("shop_id", "city_number", "per_pay"),
                "shop_id",
                ["paid"],
            )
            .groupBy("city_number", "slide")
            .agg(
                F.sum("paid").alias("payments"),
                sum_or_zero(turnover("paid")).alias("turnover"),
            )
        )
        windowed_totals = city_totals.withColumn(
            "window", F.window("slide", window_interval, slide_interval)
        ).selectExpr(
            "city_number",
            "window.start AS window_start",
            "window.end AS window_end",
            "payments",
            "turnover",
        )
        windows_table.merge(window_agg(windowed_totals), window_agg, txn_id)

    runner.run("city_windows", drop_null_timestamps(payments), process_batch)
    return windows_table.read()
