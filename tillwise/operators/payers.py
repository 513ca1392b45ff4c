"""Payer lifecycle analytics: cohorts, retention and churn, repeat visit intervals, and RFM segmentation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date, month_start
from tillwise.functions.measures import sum_or_zero, sum_columns, turnover
from tillwise.operators.events import (
    drop_null_keys,
    latest_date,
    listed,
    distinct_user_shop_days,
)
from tillwise.plans.joins import lookup
from tillwise.plans.ranking import with_running_totals
from tillwise.plans.stages import materialize_with_metrics


def build_cohort_matrix(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute monthly retention and turnover per cohort, defined by category and month of first payment in it."""
    categories = shops.filter("cate_3_code IS NOT NULL").select(
        "shop_id", "cate_3_code", "per_pay"
    )
    user_months = (
        lookup(
            _aggregate_payer_months(payments), categories, "shop_id", traffic=payments
        )
        .groupBy("cate_3_code", "user_id", "month")
        .agg(F.sum(turnover()).alias("spend"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("user_id", "cate_3_code")),
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = user_months.groupBy(
        "cate_3_code", "cohort_month", months_since
    ).agg(F.count("*").alias("active_users"), sum_or_zero("spend").alias("turnover"))
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_users = F.max("active_users").over(
        Window.partitionBy("cate_3_code", "cohort_month")
    )
    return cohort_activity.withColumn("cohort_users", cohort_users).select(
        "cate_3_code",
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        F.try_divide("active_users", "cohort_users").alias("retention"),
        "turnover",
    )


def compute_payer_flows(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost payers per shop and month, relative to the previous month."""
    valid_payments = drop_null_keys(payments)
    payer_months = valid_payments.select(
        "shop_id", "user_id", month_start().alias("month")
    ).distinct()
    previous_active_month = F.lag("month").over(
        Window.partitionBy("user_id", "shop_id").orderBy("month")
    )
    monthly_counts = (
        payer_months.withColumn("before", previous_active_month)
        .groupBy("shop_id", "month")
        .agg(
            F.count("*").alias("payers"),
            F.count_if(F.col("before").isNull()).alias("new_payers"),
            F.count_if(F.add_months("before", 1) == F.col("month")).alias("retained"),
        )
    )
    # Carry each month's payer count into the next month, so that month gets a row even if it has no payments.
    stacked_counts = monthly_counts.selectExpr(
        "shop_id",
        "stack(2, month, payers, new_payers, retained, 0L, add_months(month, 1), 0L, 0L, 0L, payers)"
        " AS (month_start, payers, new_payers, retained, had)",
    )
    flows = stacked_counts.groupBy("shop_id", "month_start").agg(
        *sum_columns("payers", "new_payers", "retained", "had")
    )
    return listed(
        flows.filter(F.col("month_start") <= latest_date(valid_payments, shops)), shops
    ).selectExpr(
        "shop_id",
        "month_start",
        "payers",
        "new_payers",
        "retained",
        "payers - new_payers - retained AS returned",
        "had - retained AS lost",
    )


def compute_repeat_intervals(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute each shop's repeat payer count and the mean, median and 90th percentile of days between visits.

    Percentiles are exact. They come from a per-shop histogram of gaps, whose size is bounded by the date range.
    """
    visit_window = Window.partitionBy("user_id", "shop_id").orderBy("event_date")
    visits = distinct_user_shop_days(payments).select(
        "shop_id",
        F.row_number().over(visit_window).alias("visit"),
        F.datediff("event_date", F.lag("event_date").over(visit_window)).alias("gap"),
    )
    histogram = visits.groupBy("shop_id", "gap").agg(
        F.count("gap").alias("times"),
        F.count_if(F.col("visit") == 1).alias("first_visits"),
        F.count_if(F.col("visit") == 2).alias("second_visits"),
    )
    shop_window = Window.partitionBy("shop_id")
    cumulative_counts = histogram.select(
        "*",
        F.sum("times").over(shop_window.orderBy("gap")).alias("reached"),
        F.sum("times").over(shop_window).alias("total"),
    )

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * pct, F.col("gap"))
        )

    per_shop = cumulative_counts.groupBy("shop_id").agg(
        F.sum("first_visits").alias("payers"),
        F.sum("second_visits").alias("repeat_payers"),
        F.sum("times").alias("gaps"),
        F.try_divide(F.sum(F.col("gap") * F.col("times")), F.sum("times")).alias(
            "mean_gap"
        ),
        percentile(50).alias("median_gap"),
        percentile(90).alias("p90_gap"),
    )
    return listed(per_shop, shops)


def estimate_survival(
    payments: DataFrame, shops: DataFrame, inactivity_days: int
) -> DataFrame:
    """Estimate Kaplan-Meier survival per category: the share of a shop's payers retained beyond `weeks` weeks.

    A payer's lifetime runs from their first to their last payment at a shop. They count as churned (`lost`) once the
    last is more than `inactivity_days` old. Later churn is not yet observable, so that cutoff is the horizon: only
    lifetimes starting before it are `at_risk`, and those without churn are right-censored at it.
    """
    valid_payments = drop_null_keys(payments)
    lifetimes = valid_payments.groupBy("user_id", "shop_id").agg(
        F.min(event_date()).alias("first_paid"), F.max(event_date()).alias("last_paid")
    )
    eligible = lifetimes.withColumn(
        "horizon", F.date_sub(latest_date(valid_payments, shops), inactivity_days)
    ).filter("first_paid < horizon")
    outcomes = eligible.selectExpr(
        "shop_id",
        "datediff(least(last_paid, horizon), first_paid) DIV 7 AS weeks",
        "last_paid < horizon AS is_lost",
    )
    per_shop = outcomes.groupBy("shop_id", "weeks").agg(
        F.count("*").alias("ended"), F.count_if("is_lost").alias("lost")
    )
    weekly_counts = (
        listed(per_shop, shops, "cate_3_code")
        .groupBy("cate_3_code", "weeks")
        .agg(*sum_columns("ended", "lost"))
    )
    category_window = Window.partitionBy("cate_3_code")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(
        category_window.orderBy("weeks")
    )
    return weekly_counts.withColumn(
        "at_risk", F.sum("ended").over(category_window.orderBy(F.desc("weeks")))
    ).select("cate_3_code", "weeks", "at_risk", "lost", survival.alias("survival"))


def count_favourite_switches(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Count how often each shop `kept` or `lost` its position as a user's favourite between consecutive months.

    A user's monthly favourite is the listed shop they paid most often, with ties broken by the smallest id.
    `main_rival_id` is the shop that users switched to most often.
    """
    favourites = (
        lookup(
            _aggregate_payer_months(payments),
            shops.select("shop_id"),
            "shop_id",
            traffic=payments,
        )
        .groupBy("user_id", "month")
        .agg(F.min(F.struct(-F.col("payments"), "shop_id")).shop_id.alias("shop_id"))
    )
    next_favourite = F.lead(F.struct("month", "shop_id")).over(
        Window.partitionBy("user_id").orderBy("month")
    )
    transitions = (
        favourites.withColumn("following", next_favourite)
        .filter("following.month = add_months(month, 1)")
        .groupBy("shop_id", F.col("following.shop_id").alias("next_id"))
        .count()
    )
    is_retained = F.col("next_id") == F.col("shop_id")
    per_shop = transitions.groupBy("shop_id").agg(
        sum_or_zero(F.when(is_retained, F.col("count"))).alias("kept"),
        sum_or_zero(F.when(~is_retained, F.col("count"))).alias("lost"),
        F.min(
            F.when(~is_retained, F.struct(-F.col("count"), "next_id", "count"))
        ).alias("rival"),
    )
    return per_shop.selectExpr(
        "shop_id",
        "kept",
        "lost",
        "rival.next_id AS main_rival_id",
        "coalesce(rival.count, 0) AS lost_to_rival",
    )


def compute_rfm_segments(
    payments: DataFrame, shops: DataFrame, num_grades: int
) -> DataFrame:
    """Grade each payer from 1 to `num_grades` on recency, frequency and spend, by the share of payers ranked lower."""
    user_shop_stats = (
        drop_null_keys(payments)
        .groupBy("shop_id", "user_id")
        .agg(F.count("*").alias("payments"), F.max(event_date()).alias("last_paid"))
    )
    per_user = (
        lookup(
            user_shop_stats,
            shops.select("shop_id", "per_pay"),
            "shop_id",
            traffic=payments,
        )
        .groupBy("user_id")
        .agg(
            F.unix_date(F.max("last_paid")).alias("last_day"),
            sum_or_zero(turnover()).alias("spend"),
            F.sum("payments").alias("payments"),
        )
    )
    users, metrics = materialize_with_metrics(per_user, latest_day=F.max("last_day"))
    grade_measures = {
        "recency_grade": "last_day",
        "frequency_grade": "payments",
        "spend_grade": "spend",
    }
    thresholds = _compute_grade_thresholds(
        users, list(grade_measures.values()), num_grades
    )

    def assign_grade(measure: str) -> Column:
        cases = [
            F.when(F.col(measure) >= row.lowest, row.grade)
            for row in thresholds
            if row.measure == measure
        ]
        return F.coalesce(*cases, F.lit(1))

    return users.select(
        "user_id",
        (F.lit(metrics["latest_day"]) - F.col("last_day")).alias("recency_days"),
        "payments",
        "spend",
        *(
            assign_grade(measure).alias(name)
            for name, measure in grade_measures.items()
        ),
    )


def _aggregate_payer_months(payments: DataFrame) -> DataFrame:
    grouped = drop_null_keys(payments).groupBy(
        "shop_id", "user_id", month_start().alias("month")
    )
    return grouped.agg(F.count("*").alias("payments"))


def _compute_grade_thresholds(
    users: DataFrame, measures: list[str], num_grades: int
) -> list:
    """Return the minimum value for each grade, highest grade first, with at most `num_grades` rows per measure.

    Grading by threshold avoids a skewed join on the values, since most users share the same few values.
    """
    histogram = (
        users.unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_counts = with_running_totals(
        histogram, ["value"], ["measure"], users=F.col("count")
    )
    grade = F.expr(
        f"CAST(1 + {int(num_grades)} * (users - count) DIV users_total AS int)"
    ).alias("grade")
    thresholds = cumulative_counts.groupBy("measure", grade).agg(
        F.min("value").alias("lowest")
    )
    return thresholds.orderBy(F.desc("grade")).take(num_grades * len(measures))
