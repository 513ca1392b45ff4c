"""Clickstream analytics: shop-to-shop transitions, view-to-payment conversion and attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start, seconds_between
from tillwise.operators.events import (
    EVENT_KEY,
    union_with_indicators,
    deduplicate_events,
    listed,
    collapse_by_event_key,
)
from tillwise.plans.graphs import page_rank
from tillwise.plans.joins import lookup
from tillwise.plans.ranking import ranking_order, top_n_per_group
from tillwise.plans.stages import materialize
from tillwise.plans.timeline import (
    assign_time_slices,
    aggregate_preceding,
    with_previous_event,
)

# With weekly slices, a one-day lookahead replicates one in seven payments, and each slice holds at most
# 604,800 distinct seconds per user and shop.
_CONVERSION_SLICE = timedelta(weeks=1)


def count_shop_transitions(
    views: DataFrame, shops: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Count `moves` from `shop_id` to `next_shop_id`: a user's consecutive views of two listed shops within `max_gap`."""
    listed_views = lookup(
        deduplicate_events(views), shops.select("shop_id"), "shop_id", traffic=views
    )
    transitions = with_previous_event(
        listed_views, ["user_id"], ["shop_id"], max_gap
    ).filter("previous.shop_id <> shop_id")
    return (
        transitions.selectExpr("previous.shop_id AS shop_id", "shop_id AS next_shop_id")
        .groupBy("shop_id", "next_shop_id")
        .agg(F.count("*").alias("moves"))
    )


def rank_next_shops(transitions: DataFrame, n: int) -> DataFrame:
    """Return the top `n` shops viewed next after each shop, with their share of its outgoing transitions.

    Expects the output of `count_shop_transitions`.
    """
    top_transitions = top_n_per_group(
        transitions, ["shop_id"], ranking_order("moves", "next_shop_id"), n
    )
    return top_transitions.join(
        _count_outgoing_transitions(transitions), "shop_id"
    ).select(
        "shop_id",
        "place",
        "next_shop_id",
        "moves",
        F.try_divide("moves", "moves_out").alias("move_share"),
    )


def compute_shop_page_rank(
    transitions: DataFrame, shops: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each shop's weighted PageRank (`attention`) and its incoming and outgoing transition counts.

    Expects the output of `count_shop_transitions`.
    """
    transitions = materialize(transitions)
    ranks = page_rank(
        shops.selectExpr("shop_id AS node"),
        transitions.selectExpr(
            "shop_id AS source", "next_shop_id AS target", "moves AS weight"
        ),
        damping,
        tolerance,
    )
    incoming_counts = transitions.groupBy(F.col("next_shop_id").alias("shop_id")).agg(
        F.sum("moves").alias("moves_in")
    )
    return (
        ranks.selectExpr("node AS shop_id", "rank AS attention")
        .join(incoming_counts, "shop_id", "left")
        .join(_count_outgoing_transitions(transitions), "shop_id", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .select("shop_id", "moves_in", "moves_out", "attention")
    )


def views_with_next_payment(
    payments: DataFrame, views: DataFrame, lookahead: timedelta
) -> DataFrame:
    """Return distinct views with `paid_at`, the user's first payment at that shop from the view to `lookahead` later.

    Payments and views are scanned in one sorted pass to avoid joining each view to all of the user's payments.
    """
    partition_keys = ["user_id", "shop_id", "slice"]
    event_time = F.col("time_stamp")
    lookahead_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(event_time.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced = assign_time_slices(
        collapse_by_event_key(union_with_indicators(payments, views)),
        -lookahead,
        _CONVERSION_SLICE,
    ).filter("is_own OR paid")
    # Repartition explicitly, since the window's own shuffle would include a second copy of each payment timestamp.
    timeline = sliced.selectExpr(
        *EVENT_KEY, "slice", "paid", "is_own AND viewed AS is_view"
    ).repartition(*partition_keys)
    with_next_payment = timeline.withColumn(
        "paid_at", F.min(F.when(F.col("paid"), event_time)).over(lookahead_window)
    )
    return with_next_payment.filter("is_view").select(
        "user_id",
        "shop_id",
        event_time,
        F.when(F.col("paid_at") - event_time <= lookahead, F.col("paid_at")).alias(
            "paid_at"
        ),
    )


def compute_monthly_conversion(
    payments: DataFrame, views: DataFrame, shops: DataFrame, lookahead: timedelta
) -> DataFrame:
    """Compute distinct views, conversions within `lookahead` and mean time to payment per listed shop and month."""
    total_wait_seconds = F.sum(
        seconds_between(F.col("time_stamp"), F.col("paid_at"))
    ).cast("double")
    monthly_totals = (
        views_with_next_payment(payments, views, lookahead)
        .groupBy("shop_id", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("views"),
            F.count("paid_at").alias("converted"),
            total_wait_seconds.alias("waited"),
        )
    )
    return listed(monthly_totals, shops).select(
        "shop_id",
        "month_start",
        "views",
        "converted",
        F.try_divide("converted", "views").alias("conversion"),
        F.try_divide("waited", "converted").alias("mean_wait_seconds"),
    )


def attribute_payments(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return distinct payments with the count and latest time of the user's views of that shop within `lookback`.

    Expects the output of `union_with_indicators`. The count is the cumulative view count minus the views older
    than `lookback`, which avoids joining payments to individual views.
    """
    user_shop_key = ["user_id", "shop_id"]
    expired_view_count = aggregate_preceding(
        "count_if(viewed)", user_shop_key, lookback + timedelta.resolution
    )
    with_view_stats = (
        assign_time_slices(collapse_by_event_key(events), lookback)
        .filter("is_own OR viewed")
        .withColumns(
            {
                "views_before": aggregate_preceding("count_if(viewed)", user_shop_key)
                - expired_view_count,
                "last_view": aggregate_preceding(
                    "max(IF(viewed, time_stamp, NULL))", user_shop_key
                ),
            }
        )
    )
    return with_view_stats.filter("is_own AND paid").selectExpr(
        *user_shop_key,
        "time_stamp AS pay_time",
        "views_before",
        "IF(views_before > 0, last_view, NULL) AS last_view_time"
    )


def _count_outgoing_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("shop_id").agg(F.sum("moves").alias("moves_out"))
