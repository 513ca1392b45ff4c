"""Filters and base aggregations of the payment and view tables, shared by the other operators.

Events are aggregated before being shuffled for a join with the shop table. Aggregates with at most one row per shop
and date are joined directly. Finer-grained ones can still be skewed by one shop, so they use `plans.joins.lookup`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date
from tillwise.plans.joins import lookup

EVENT_KEY = ["user_id", "shop_id", "time_stamp"]
HAS_COMPLETE_KEY = (
    "user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL"
)


def drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.filter("time_stamp IS NOT NULL")


def drop_null_keys(events: DataFrame) -> DataFrame:
    """Drop events with a null user ID, shop ID or timestamp."""
    return events.filter(HAS_COMPLETE_KEY)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return distinct event keys, excluding those with a null field."""
    return drop_null_keys(events).select(EVENT_KEY).distinct()


def union_with_indicators(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Union both tables, adding 0/1 indicator columns `payments` and `views` that sum to row counts."""
    return payments.selectExpr("*", "1 AS payments", "0 AS views").unionByName(
        views.selectExpr("*", "0 AS payments", "1 AS views")
    )


def union_with_source(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Union both tables, recording each row's table name in `source`."""
    return payments.selectExpr("'user_pay' AS source", "*").unionByName(
        views.selectExpr("'user_view' AS source", "*")
    )


def collapse_by_event_key(events: DataFrame) -> DataFrame:
    """Collapse `union_with_indicators` output to one row per (user, shop, timestamp) with `paid` and `viewed` flags."""
    flags = [
        (F.max("payments") == 1).alias("paid"),
        (F.max("views") == 1).alias("viewed"),
    ]
    return drop_null_keys(events).groupBy(EVENT_KEY).agg(*flags)


def listed(df: DataFrame, shops: DataFrame, *attributes: Column | str) -> DataFrame:
    """Filter per-shop or per-day rows to shops listed in `shops`, adding the given shop `attributes`."""
    return df.join(shops.select("shop_id", *attributes), "shop_id")


def count_by_shop(events: DataFrame, count_col: str) -> DataFrame:
    """Count rows per `shop_id` as `count_col`."""
    return events.groupBy("shop_id").agg(F.count("*").alias(count_col))


def count_by_shop_and_date(
    events: DataFrame, count_col: str, date_col: str = "event_date"
) -> DataFrame:
    """Count rows per `shop_id` and date (`date_col`) as `count_col`. Null timestamps are grouped under a null date."""
    return events.groupBy("shop_id", event_date().alias(date_col)).agg(
        F.count("*").alias(count_col)
    )


def distinct_user_shop_days(
    events: DataFrame, date_col: str = "event_date"
) -> DataFrame:
    """Return distinct (shop, user, date) combinations."""
    return (
        drop_null_keys(events)
        .select("shop_id", "user_id", event_date().alias(date_col))
        .distinct()
    )


def distinct_payer_shop_pairs(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Return distinct (shop, user) pairs for payments at listed shops, excluding null user IDs."""
    pairs = (
        payments.filter("user_id IS NOT NULL").select("shop_id", "user_id").distinct()
    )
    return lookup(pairs, shops.select("shop_id"), "shop_id", traffic=payments)


def latest_date(events: DataFrame, shops: DataFrame) -> Column:
    """Return the latest event date across listed shops as a scalar subquery."""
    latest_dates = events.groupBy("shop_id").agg(F.max(event_date()).alias("last_day"))
    return listed(latest_dates, shops).agg(F.max("last_day")).scalar()
