"""Data quality checks for ingested events, and the impact of data issues on reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import is_in_date_range, event_date
from tillwise.functions.measures import sum_or_zero, sum_columns, turnover
from tillwise.operators.events import (
    EVENT_KEY,
    HAS_COMPLETE_KEY,
    union_with_indicators,
    union_with_source,
    drop_null_timestamps,
    drop_null_keys,
    listed,
)
from tillwise.plans.joins import lookup_preaggregated, prune_if_broadcastable
from tillwise.plans.timeline import repeat_rows, with_previous_event


def audit_loads(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Count duplicates and rows with nulls, unlisted shops or unpriced shops per source table and `load_date`.

    Among rows with the same complete key, one in the earliest load is the original; the rest are repeats in their load.
    """
    events = union_with_source(payments, views)
    load_key = ["source", "load_date"]
    conditions = {
        "sent": "true",
        "with_user": "user_id IS NOT NULL",
        "with_time": "time_stamp IS NOT NULL",
        "complete": HAS_COMPLETE_KEY,
    }
    indicators = events.selectExpr(
        *load_key,
        "shop_id",
        *(f"IF({condition}, 1, 0) AS {name}" for name, condition in conditions.items()),
    )
    price_flags = shops.selectExpr(
        "shop_id", "coalesce(per_pay > 0, false) AS is_priced"
    )
    metric_exprs = {
        "row_count": "sent",
        "null_users": "sent - with_user",
        "null_shops": "IF(shop_id IS NULL, sent, 0)",
        "null_times": "sent - with_time",
        "unlisted": "IF(shop_id IS NOT NULL AND is_priced IS NULL, sent, 0)",
        "unpriced": "IF(NOT is_priced, sent, 0)",
    }
    load_metrics = (
        lookup_preaggregated(
            indicators, price_flags, "shop_id", list(conditions), "left"
        )
        .groupBy(load_key)
        .agg(
            F.sum("complete").alias("complete"),
            *(F.sum(F.expr(expr)).alias(name) for name, expr in metric_exprs.items()),
        )
    )
    original_counts = (
        drop_null_keys(events)
        .groupBy("source", *EVENT_KEY)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy(load_key)
        .agg(F.count("*").alias("originals"))
    )
    return load_metrics.join(original_counts, load_key, "left").selectExpr(
        *load_key, *metric_exprs, "complete - coalesce(originals, 0) AS repeats"
    )


def find_unlisted_shops(
    payments: DataFrame, views: DataFrame, shops: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return shop ids that have events but are missing from the shop list, flagging those present in `changes`."""
    events = prune_if_broadcastable(
        union_with_indicators(payments, views).filter("shop_id IS NOT NULL"),
        shops,
        "shop_id",
        "left_anti",
    )
    per_shop = events.groupBy("shop_id").agg(
        *sum_columns("payments", "views"),
        F.count_distinct("user_id").alias("users"),
        F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"),
    )
    changed_shops = changes.selectExpr("shop_id", "true AS has_change").distinct()
    return (
        per_shop.join(shops, "shop_id", "left_anti")
        .join(changed_shops, "shop_id", "left")
        .fillna({"has_change": False})
    )


def compute_arrival_delays(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Count rows per source table by days from event date to load date, with the cumulative share of arrivals."""
    delays = (
        drop_null_timestamps(union_with_source(payments, views))
        .groupBy("source", F.datediff("load_date", event_date()).alias("delay_days"))
        .agg(F.count("*").alias("row_count"))
    )
    source_window = Window.partitionBy("source")
    cumulative_share = F.sum("row_count").over(
        source_window.orderBy("delay_days")
    ) / F.sum("row_count").over(source_window)
    return delays.withColumn("arrived_share", cumulative_share)


def find_restated_counts(
    payments: DataFrame,
    views: DataFrame,
    shops: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the period's daily counts that were restated by late-arriving rows loaded after `end_date`."""
    is_on_time = F.col("load_date") <= end_date
    restated_counts = (
        union_with_indicators(payments, views)
        .filter(is_in_date_range(start_date, end_date))
        .groupBy("shop_id", event_date().alias("event_date"))
        .agg(
            sum_or_zero(F.when(is_on_time, F.col("payments"))).alias("payments_before"),
            F.sum("payments").alias("payments_after"),
            sum_or_zero(F.when(is_on_time, F.col("views"))).alias("views_before"),
            F.sum("views").alias("views_after"),
        )
        .filter("payments_after > payments_before OR views_after > views_before")
    )
    return listed(restated_counts, shops, "per_pay").select(
        *restated_counts.columns,
        F.expr("IF(payments_before + views_before = 0, 'new', 'revised')").alias(
            "change_kind"
        ),
        turnover(F.col("payments_after") - F.col("payments_before")).alias(
            "turnover_added"
        ),
    )


def flag_double_payments(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each distinct payment row with a complete key, counting its `copies` and duplicates (`doubles`).

    A duplicate occurs within `max_gap` of the user's previous payment at that shop, even if that is also a duplicate.
    """
    payment_counts = (
        drop_null_keys(payments)
        .groupBy(*EVENT_KEY, "load_date")
        .agg(F.count("*").alias("copies"))
    )
    with_previous = with_previous_event(
        payment_counts, ["user_id", "shop_id"], ["load_date"], max_gap
    )
    return with_previous.selectExpr(
        *payment_counts.columns, "IF(previous IS NULL, copies - 1, copies) AS doubles"
    )


def split_double_payments(
    payments: DataFrame, flagged_payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split payments into deduplicated rows and duplicates using `flag_double_payments` output. No rows are lost."""
    columns = [*EVENT_KEY, "load_date"]
    deduplicated = (
        flagged_payments.filter("doubles < copies")
        .select(columns)
        .unionByName(payments.filter(f"NOT ({HAS_COMPLETE_KEY})"))
    )
    return deduplicated, repeat_rows(flagged_payments, F.col("doubles"), "copy").select(
        columns
    )


def summarize_double_payments(
    deduplicated: DataFrame, duplicates: DataFrame, shops: DataFrame
) -> DataFrame:
    """Count retained and duplicate payments per listed shop, with the excess turnover caused by duplicates."""
    flagged_payments = deduplicated.selectExpr("shop_id", "false AS is_double").union(
        duplicates.selectExpr("shop_id", "true")
    )
    counts = flagged_payments.groupBy("shop_id").agg(
        F.count("*").alias("payments"), F.count_if("is_double").alias("doubles")
    )
    return listed(counts, shops, "per_pay").select(
        *counts.columns,
        F.expr("payments - doubles AS kept"),
        turnover("doubles").alias("excess_turnover"),
    )
