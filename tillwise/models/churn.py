"""Churn prediction: which of a month's payers will make no payment in the following month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.models.fitting import (
    feature_columns,
    fit_logistic_regression,
    collapse_duplicate_examples,
)
from tillwise.operators.events import union_with_indicators, drop_null_timestamps
from tillwise.plans.stages import materialize

# Payer features as of month end. All are based on distinct dates, so duplicate events do not affect them.
_FEATURES = {
    "pay_days": "ln(pay_days)",
    "one_day": "IF(pay_days = 1, 1, 0)",
    "quiet_days": "month_days - last_paid",
    "missed_visits": "sqrt((month_days - last_paid) * (pay_days + days_month_before) / (last_paid + 30))",
    "unseen_days": "month_days - greatest(last_paid, last_viewed)",
    "view_days": "ln(1 + view_days)",
    "days_month_before": "ln(1 + days_month_before)",
    "days_ever": "ln(days_ever)",
    "newcomer": "IF(days_ever = pay_days, 1, 0)",
    "once_ever": "IF(days_ever = 1, 1, 0)",
}


def build_churn_features(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Build one row per user and `month` with payments, holding month-end features and the `churned` label."""
    # Bit d of each bitmask represents day d of the month.
    user_months = (
        drop_null_timestamps(union_with_indicators(payments, views))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", month_start().alias("month"))
        .agg(
            F.expr(
                "bit_or(shiftleft(CAST(payments AS bigint), day(time_stamp)))"
            ).alias("paid"),
            F.expr("bit_or(shiftleft(CAST(views AS bigint), day(time_stamp)))").alias(
                "viewed"
            ),
            F.expr("max(payments * day(time_stamp))").alias("last_paid"),
            F.expr("max(views * day(time_stamp))").alias("last_viewed"),
        )
        .filter("paid > 0")
        .selectExpr(
            "*",
            "CAST(bit_count(paid) AS bigint) AS pay_days",
            "bit_count(viewed) AS view_days",
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    labeled = user_months.withColumns(
        {
            "month_days": F.dayofmonth(F.last_day("month")),
            "days_ever": F.sum("pay_days").over(user_window),
            "days_month_before": F.coalesce(
                F.sum("pay_days").over(user_window.rangeBetween(-1, -1)), F.lit(0)
            ),
            "churned": F.count("*").over(user_window.rangeBetween(1, 1)) == 0,
        }
    )
    return labeled.selectExpr(
        "user_id", "month", "pay_days", "churned", *feature_columns(_FEATURES)
    )


def predict_churn(payments: DataFrame, views: DataFrame, month: date) -> DataFrame:
    """Predict `churn_probability` for each payer in `month`, training on the labels known by the end of that month."""
    month = month.replace(day=1)
    features = materialize(
        build_churn_features(payments, views).filter(F.col("month") <= month)
    )
    probability = fit_logistic_regression(
        collapse_duplicate_examples(features.filter(F.col("month") < month), "churned"),
        "churned",
    )
    return features.filter(F.col("month") == month).select(
        "user_id", "pay_days", "churned", probability.alias("churn_probability")
    )
