"""Conversion prediction: whether a user who views a shop's page will pay there within 24 hours."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date
from tillwise.functions.measures import sum_columns
from tillwise.models.fitting import feature_columns, fit_logistic_regression
from tillwise.operators.events import EVENT_KEY, drop_null_keys, listed
from tillwise.plans.joins import find_hot_keys
from tillwise.plans.sizing import estimate_task_count
from tillwise.plans.stages import materialize
from tillwise.plans.timeline import assign_time_slices, aggregate_preceding

# A view within this interval of the user's previous view counts as browsing, which converts less often.
_BROWSING_WINDOW = timedelta(minutes=30)

# Counts of prior days with a payment, a view and both. They are computed per user-shop pair (pair_), per
# user (user_) and per shop (shop_).
_COUNT_COLUMNS = ("paid", "viewed", "both")

# Features available at view time.
_FEATURES = {
    "is_customer": "IF(pair_paid > 0, 1, 0)",
    "pair_paid": "log1p(pair_paid)",
    "pair_viewed": "log1p(pair_viewed)",
    "pair_both": "log1p(pair_both)",
    "days_away": "coalesce(ln(datediff(day, last_paid_here)), 0)",
    "paid_today": "IF(paid_today, 1, 0)",
    "is_payer": "IF(user_paid > 0, 1, 0)",
    "user_paid": "log1p(user_paid)",
    "user_viewed": "log1p(user_viewed)",
    "user_both": "log1p(user_both)",
    "only_looks": "IF(user_paid = 0, log1p(user_viewed), 0)",
    "pays_elsewhere": "IF(pair_paid = 0, log1p(user_paid), 0)",
    "browsing": "IF(browsing, 1, 0)",
    "customer_browsing": "IF(browsing AND pair_paid > 0, 1, 0)",
    "shop_rate": "ln((shop_both + 2) / (shop_viewed + 6))",
}


def predict_conversion(
    payments: DataFrame,
    views: DataFrame,
    shops: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Predict the conversion `probability` of each user's first view of a listed shop on each date in the range.

    The model is trained on all views whose following day ended before `start_date`.
    """
    features = materialize(build_conversion_features(payments, views, shops))
    probability = fit_logistic_regression(
        features.filter(F.col("day") < start_date - timedelta(1)), "converted"
    )
    return features.filter(F.col("day").between(start_date, end_date)).select(
        "user_id", "shop_id", "view_time", "converted", probability.alias("probability")
    )


def build_conversion_features(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return the first `view_time`, features and `converted` label per user, listed shop and `day` with views.

    The label needs no event-level data: it is derived from the day's last payment and the next day's first.
    """
    daily_activity = materialize(
        _with_history(_aggregate_user_shop_days(payments, views))
    )
    unsalted = daily_activity.filter("part IS NULL")
    salted = daily_activity.filter("part IS NOT NULL")
    salted_with_totals = salted.drop(*(f"user_{name}" for name in _COUNT_COLUMNS)).join(
        _sum_prior_days(salted, "user"), ["user_id", "day"]
    )
    return (
        unsalted.unionByName(salted_with_totals)
        .filter("view_time IS NOT NULL")
        .join(
            listed(_sum_prior_days(daily_activity, "shop"), shops), ["shop_id", "day"]
        )
        .selectExpr(
            "user_id",
            "shop_id",
            "day",
            "view_time",
            "converted",
            *feature_columns(_FEATURES),
        )
    )


def _aggregate_user_shop_days(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate per user, shop and day: activity flags, first and last payment, first view and its `browsing` flag.

    Each user's rows stay in one partition. Only hot keys, such as crawlers, are salted by shop across several
    partitions, with the salt stored in `part`.
    """
    payments, views = (
        drop_null_keys(events).select(EVENT_KEY) for events in (payments, views)
    )
    event_time = F.col("time_stamp")
    prev_view_time = aggregate_preceding(
        "max(time_stamp)", ["user_id"], timedelta.resolution
    )
    flagged_views = (
        assign_time_slices(views, _BROWSING_WINDOW)
        .repartition(estimate_task_count(views), "user_id", "slice")
        .withColumn(
            "follows_view",
            F.coalesce(event_time - prev_view_time <= _BROWSING_WINDOW, F.lit(False)),
        )
        .filter("is_own")
        .select(*EVENT_KEY, "follows_view")
    )
    hot_users = materialize(find_hot_keys(payments.union(views), "user_id"))
    is_view = F.col("follows_view").isNotNull()
    first_view_time = F.min(F.when(is_view, event_time))
    pay_time = F.when(~is_view, event_time)
    return (
        flagged_views.unionByName(payments, allowMissingColumns=True)
        .join(F.broadcast(hot_users), "user_id", "left")
        .select(
            *flagged_views.columns,
            F.pmod(F.xxhash64("shop_id"), "_salts").alias("part"),
        )
        .repartition(estimate_task_count(payments, views), "user_id", "part")
        .groupBy("user_id", "part", "shop_id", event_date().alias("day"))
        .agg(
            first_view_time.alias("view_time"),
            (F.min(F.when(F.col("follows_view"), event_time)) == first_view_time).alias(
                "browsing"
            ),
            F.min(pay_time).alias("first_pay"),
            F.max(pay_time).alias("last_pay"),
        )
        .selectExpr(
            "*", "nvl2(first_pay, 1, 0) AS paid", "nvl2(view_time, 1, 0) AS viewed"
        )
        .withColumn("both", F.col("paid") * F.col("viewed"))
    )


def _with_history(daily_activity: DataFrame) -> DataFrame:
    """Add the label and the prior-day counts per user-shop pair and per user and `part`.

    Reuses the partitioning of `_aggregate_user_shop_days` to avoid a shuffle.
    """
    pair_window = Window.partitionBy("user_id", "part", "shop_id").orderBy("day")
    user_window = Window.partitionBy("user_id", "part").orderBy(F.unix_date("day"))
    frame_bounds = (Window.unboundedPreceding, -1)
    prior_windows = {
        "pair": pair_window.rowsBetween(*frame_bounds),
        "user": user_window.rangeBetween(*frame_bounds),
    }
    return daily_activity.withColumn(
        "next_pay", F.lead("first_pay").over(pair_window)
    ).select(
        *(
            "user_id",
            "part",
            "shop_id",
            "day",
            "view_time",
            "browsing",
            *_COUNT_COLUMNS,
        ),
        F.expr("first_pay < view_time AS paid_today"),
        F.expr(
            "coalesce(last_pay >= view_time OR next_pay <= view_time + INTERVAL 24 HOURS, false) AS converted"
        ),
        F.max(F.expr("IF(paid = 1, day, NULL)"))
        .over(prior_windows["pair"])
        .alias("last_paid_here"),
        *(
            F.coalesce(F.sum(name).over(window), F.lit(0)).alias(f"{entity}_{name}")
            for entity, window in prior_windows.items()
            for name in _COUNT_COLUMNS
        ),
    )


def _sum_prior_days(daily_activity: DataFrame, entity: str) -> DataFrame:
    """Sum the counts per `entity` (user or shop) over all days before each `day` with a view."""
    key = f"{entity}_id"
    running_window = Window.partitionBy(key).orderBy("day")
    prior_totals = [
        (F.sum(name).over(running_window) - F.col(name)).alias(f"{entity}_{name}")
        for name in _COUNT_COLUMNS
    ]
    counts = (
        daily_activity.groupBy(key, "day")
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .select(key, "day", "viewed", *prior_totals)
    )
    return counts.filter("viewed > 0").drop("viewed")
