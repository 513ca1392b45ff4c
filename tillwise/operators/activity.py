"""Payment and view aggregates by shop and date, by city and category, by hour, and across the marketplace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date
from tillwise.functions.measures import sum_or_zero, sum_columns, turnover
from tillwise.functions.parsing import city_number
from tillwise.operators.events import (
    union_with_indicators,
    drop_null_timestamps,
    listed,
    count_by_shop,
)
from tillwise.operators.spend import count_user_payments
from tillwise.plans.joins import lookup, lookup_preaggregated
from tillwise.plans.sizing import estimate_task_count


def aggregate_daily_shop_activity(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Aggregate payments, views, distinct users and turnover for each listed shop and date with events."""
    per_user = (
        drop_null_timestamps(union_with_indicators(payments, views))
        .select(
            "shop_id", event_date().alias("event_date"), "user_id", "payments", "views"
        )
        .repartition(estimate_task_count(payments, views), "shop_id", "event_date")
        .groupBy("shop_id", "event_date", "user_id")
        .agg(F.sum("payments").alias("paid"), F.sum("views").alias("viewed"))
    )
    is_payer = F.expr("user_id IS NOT NULL AND paid > 0")
    is_viewer = F.expr("user_id IS NOT NULL AND viewed > 0")
    per_day = per_user.groupBy("shop_id", "event_date").agg(
        F.sum("paid").alias("payments"),
        F.sum("viewed").alias("views"),
        F.count_if(is_payer).alias("payers"),
        F.count_if(is_viewer).alias("viewers"),
        F.count_if(is_payer & is_viewer).alias("viewing_payers"),
    )
    return listed(per_day, shops, "per_pay").select(
        *per_day.columns, turnover().alias("turnover")
    )


def aggregate_by_city_and_category(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Aggregate shops, payments, views, payers and turnover by city and category, with subtotals and a grand total.

    `level` distinguishes subtotal rows from groups whose city or category is null.
    """
    group_keys = ["city_number", "cate_3_code"]
    shop_attributes = shops.select(
        "shop_id", city_number().alias("city_number"), "cate_3_code", "per_pay"
    )
    shop_rows = shop_attributes.join(
        count_by_shop(views, "views"), "shop_id", "left"
    ).select(*group_keys, F.lit(1).alias("shops"), "views")
    payer_rows = lookup(
        count_user_payments(payments), shop_attributes, "shop_id", traffic=payments
    ).select(*group_keys, "user_id", "payments", turnover().alias("turnover"))
    level = F.lit(["both", "city", "category", "all"])[F.grouping_id().cast("int")]
    totals = (
        shop_rows.unionByName(payer_rows, allowMissingColumns=True)
        .cube(*group_keys)
        .agg(
            level.alias("level"),
            F.count_distinct("user_id").alias("payers"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("shops", "payments", "views", "turnover")
            ),
        )
    )
    return totals.select(
        "level", *group_keys, "shops", "payments", "views", "payers", "turnover"
    )


def build_weekday_hour_profile(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Count payments and views by category, weekday (Monday is 1) and hour, with their shares of the category total."""
    hour_of_week = [
        (F.weekday("time_stamp") + 1).alias("day_of_week"),
        F.hour("time_stamp").alias("hour_of_day"),
    ]
    count_cols = ["payments", "views"]
    events = drop_null_timestamps(union_with_indicators(payments, views)).select(
        "shop_id", *hour_of_week, *count_cols
    )
    categorized_events = lookup_preaggregated(
        events, shops.select("shop_id", "cate_3_code"), "shop_id", count_cols
    )
    per_category = categorized_events.groupBy(
        "cate_3_code", "day_of_week", "hour_of_day"
    ).agg(*sum_columns(*count_cols))
    category_window = Window.partitionBy("cate_3_code")
    return per_category.select(
        "*",
        F.try_divide("payments", F.sum("payments").over(category_window)).alias(
            "payment_share"
        ),
        F.try_divide("views", F.sum("views").over(category_window)).alias("view_share"),
    )


def count_rolling_active_users(
    payments: DataFrame, views: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Count exact distinct users on each active date and in its trailing `week_days` and `month_days` windows.

    Each of a user's active dates covers the interval until their next one, so a user counts once in any window.
    Users are aggregated by date and interval length before the intervals are exploded into dates.
    """
    user_days = (
        drop_null_timestamps(payments.unionByName(views).filter("user_id IS NOT NULL"))
        .select("user_id", event_date().alias("active_on"))
        .distinct()
    )
    next_active = F.lead("active_on").over(
        Window.partitionBy("user_id").orderBy("active_on")
    )
    intervals = user_days.select(
        "active_on",
        F.least(F.datediff(next_active, "active_on"), F.lit(month_days)).alias(
            "stands"
        ),
    )
    exploded_intervals = (
        intervals.groupBy("active_on", "stands")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1)))
    )
    window_lengths = {
        "day_users": 1,
        "week_users": week_days,
        "month_users": month_days,
    }
    counts = exploded_intervals.groupBy(
        F.date_add("active_on", F.col("age")).alias("event_date")
    ).agg(
        *(
            F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
            for name, days in window_lengths.items()
        )
    )
    return counts.filter("day_users > 0").withColumn(
        "stickiness", F.try_divide("day_users", "month_users")
    )
