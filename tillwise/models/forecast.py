"""Forecast daily payment counts per shop."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import is_in_date_range, event_date
from tillwise.functions.measures import sum_or_zero
from tillwise.operators.events import count_by_shop_and_date, listed
from tillwise.plans.joins import lookup
from tillwise.plans.stages import materialize

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.8
# Prior strength: at this many weighted payments, a shop's own weekly seasonality and its category's weigh equally.
_PATTERN_PRIOR = 300.0


def forecast_payments(
    payments: DataFrame, shops: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return a daily `forecast` for `horizon_days` from `start_date`, for each listed shop with earlier payments.

    The forecast is the shop's weekly level, exponentially smoothed since its first payment, times its weekday share.
    Most shops have too few payments to estimate their own seasonality, so it is shrunk towards their category's.
    """
    history = count_by_shop_and_date(
        payments.filter(event_date() < start_date), "payments"
    )
    weeks_ago = F.floor((F.datediff(F.lit(start_date), "event_date") - 1) / 7)
    weighted_payments = F.col("payments") * F.pow(_WEEKLY_DECAY, weeks_ago)
    weekday_sums = [
        sum_or_zero(F.when(F.col("weekday") == weekday, F.col("weighted")))
        for weekday in range(7)
    ]
    per_shop = (
        history.withColumns(
            {
                "weekday": F.weekday("event_date"),
                "weighted": weighted_payments.cast("decimal(28,12)"),
            }
        )
        .groupBy("shop_id")
        .agg(
            F.array(weekday_sums).alias("by_weekday"),
            F.sum("weighted").alias("total"),
            F.max(weeks_ago).alias("weeks"),
        )
    )
    # Wrap the category in a struct to make the join key null-safe.
    categorised = materialize(
        listed(per_shop, shops, F.struct("cate_3_code").alias("category"))
    )
    shop_weekdays = categorised.select(
        "*", F.posexplode("by_weekday").alias("weekday", "own")
    )

    category_totals = shop_weekdays.groupBy("category", "weekday").agg(
        (F.sum("own").cast("double") + _PATTERN_PRIOR / 7).alias("amount")
    )
    category_shares = category_totals.withColumn(
        "usual", F.col("amount") / F.sum("amount").over(Window.partitionBy("category"))
    )
    weekly_level = (
        F.col("total")
        * (1 - _WEEKLY_DECAY)
        / (1 - F.pow(_WEEKLY_DECAY, F.col("weeks") + 1))
    )
    weekday_share = (F.col("own") + _PATTERN_PRIOR * F.col("usual")) / (
        F.col("total") + _PATTERN_PRIOR
    )
    return (
        lookup(shop_weekdays, materialize(category_shares), ["category", "weekday"])
        .withColumn(
            "pay_date",
            F.explode(
                F.sequence(
                    F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
                )
            ),
        )
        .filter("weekday(pay_date) = weekday")
        .select("shop_id", "pay_date", (weekly_level * weekday_share).alias("forecast"))
    )


def with_actuals_and_baseline(
    forecasts: DataFrame, payments: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Add the `actual` count and a seasonal naive `baseline` (the same weekday in the week before `start_date`)."""
    recent_payments = payments.filter(
        is_in_date_range(
            start_date - timedelta(7), start_date + timedelta(horizon_days - 1)
        )
    )
    actuals = count_by_shop_and_date(recent_payments, "actual", "pay_date")
    baseline = actuals.filter(F.col("pay_date") < start_date).selectExpr(
        "shop_id", "weekday(pay_date) AS weekday", "actual AS baseline"
    )
    return (
        forecasts.withColumn("weekday", F.weekday("pay_date"))
        .join(actuals, ["shop_id", "pay_date"], "left")
        .join(baseline, ["shop_id", "weekday"], "left")
        .fillna(0, ["actual", "baseline"])
        .select("shop_id", "pay_date", "actual", "baseline", "forecast")
    )
