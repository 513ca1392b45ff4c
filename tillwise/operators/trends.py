"""Payment trends per shop. Every window here runs over at most one row per date or month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date, month_start
from tillwise.functions.measures import sum_columns, turnover
from tillwise.operators.events import (
    count_by_shop_and_date,
    drop_null_timestamps,
    listed,
)
from tillwise.plans.joins import prune_if_broadcastable
from tillwise.plans.ranking import ranking_order, with_row_numbers
from tillwise.plans.sizing import estimate_task_count
from tillwise.plans.stages import materialize


def aggregate_monthly_payments(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Count `payments` and distinct `pay_days` per listed shop and month, and add the shop's price."""
    day_bit = F.expr("shiftleft(1L, day(time_stamp))")
    monthly = (
        drop_null_timestamps(payments)
        .groupBy("shop_id", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("payments"),
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("pay_days"),
        )
    )
    return listed(monthly, shops, "per_pay")


def build_monthly_leaderboard(
    payments: DataFrame, shops: DataFrame, n: int
) -> DataFrame:
    """Return each month's top `n` priced shops by turnover per trading day, with their overall prior-month rank."""
    monthly = aggregate_monthly_payments(
        payments, shops.filter("per_pay IS NOT NULL")
    ).select(
        "month_start",
        "shop_id",
        turnover().alias("turnover"),
        "pay_days",
        F.try_divide(turnover(), "pay_days").alias("daily_turnover"),
    )
    ranked = with_row_numbers(monthly, ranking_order("daily_turnover"), ["month_start"])
    previous_ranks = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "shop_id",
        F.col("place").alias("previous_place"),
    )
    leaders = ranked.filter(F.col("place") <= n).join(
        previous_ranks, ["month_start", "shop_id"], "left"
    )
    return leaders.select(
        "month_start",
        "place",
        "shop_id",
        "turnover",
        "pay_days",
        "daily_turnover",
        "previous_place",
    )


def compute_turnover_growth(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year turnover ratios per shop and calendar month."""
    shop_window = Window.partitionBy("shop_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def lag_turnover(months: int) -> Column:
        return turnover(
            F.coalesce(
                F.sum("payments").over(shop_window.rangeBetween(-months, -months)),
                F.lit(0),
            )
        )

    monthly = aggregate_monthly_payments(payments, shops).select(
        "shop_id",
        "month_start",
        turnover().alias("turnover"),
        lag_turnover(1).alias("previous_month"),
        lag_turnover(12).alias("previous_year"),
    )
    return monthly.select(
        "*",
        F.try_divide("turnover", "previous_month").alias("month_ratio"),
        F.try_divide("turnover", "previous_year").alias("year_ratio"),
    )


def compute_rolling_turnover(
    payments: DataFrame, shops: DataFrame, window_days: int
) -> DataFrame:
    """Compute turnover per trading day and per payer over a trailing window, for each shop and trading day.

    Distinct payers are counted exactly without exploding each user across the window: a running sum adds 1 on
    each payment date and subtracts 1 on the user's next one, or when the date leaves the window if that is sooner.
    """
    num_tasks = estimate_task_count(payments)
    events = drop_null_timestamps(payments).select(
        "shop_id", "user_id", event_date().alias("paid_on")
    )
    # Payments with a null user need no next payment date, so salt them by date to avoid skew.
    events = events.withColumn(
        "part", F.when(F.col("user_id").isNull(), F.col("paid_on"))
    )
    payer_keys = ["user_id", "shop_id", "part"]
    user_days = (
        events.repartition(num_tasks, *payer_keys)
        .groupBy(*payer_keys, "paid_on")
        .count()
    )
    next_pay_date = F.lead("paid_on").over(
        Window.partitionBy(payer_keys).orderBy("paid_on")
    )
    deltas = user_days.select(
        "*",
        F.least(next_pay_date, F.date_add("paid_on", window_days)).alias("leaves_on"),
        F.col("user_id").isNotNull().cast("int").alias("known"),
    ).selectExpr(
        "shop_id",
        "stack(2, paid_on, count, known, leaves_on, 0L, -known) AS (pay_date, paid, step)",
    )
    daily = (
        deltas.repartition(num_tasks, "shop_id", "pay_date")
        .groupBy("shop_id", "pay_date")
        .agg(*sum_columns("paid", "step"))
    )

    cumulative_window = Window.partitionBy("shop_id").orderBy(F.unix_date("pay_date"))
    rolling_window = cumulative_window.rangeBetween(1 - window_days, 0)
    is_trading_day = F.col("paid") > 0
    rolling_totals = daily.repartition(num_tasks, "shop_id").select(
        "*",
        F.sum("paid").over(rolling_window).alias("payments"),
        F.count_if(is_trading_day).over(rolling_window).alias("pay_days"),
        F.sum("step").over(cumulative_window).alias("payers"),
    )
    return listed(rolling_totals.filter(is_trading_day), shops, "per_pay").select(
        "shop_id",
        "pay_date",
        "payments",
        "pay_days",
        "payers",
        F.try_divide(turnover(), "pay_days").alias("daily_turnover"),
        F.try_divide(turnover(), "payers").alias("spend_per_payer"),
    )


def detect_payment_spikes(
    payments: DataFrame,
    shops: DataFrame,
    baseline_days: int,
    factor: int,
    min_payments: int,
) -> DataFrame:
    """Return days with at least `min_payments` and more than `factor` times the shop's trailing daily mean.

    A shop is only evaluated once it has a full `baseline_days` of history. Spikes are rare, so their distinct
    payers are counted in a second pass over the payments of just those days.
    """
    daily = count_by_shop_and_date(
        drop_null_timestamps(payments), "payments", "pay_date"
    )
    shop_window = Window.partitionBy("shop_id").orderBy(F.unix_date("pay_date"))
    candidate_shops = listed(
        daily.filter(F.col("payments") >= min_payments).select("shop_id").distinct(),
        shops,
    )
    daily_stats = listed(daily, candidate_shops).select(
        "*",
        F.coalesce(
            F.sum("payments").over(shop_window.rangeBetween(-baseline_days, -1)),
            F.lit(0),
        ).alias("before"),
        F.datediff("pay_date", F.min("pay_date").over(shop_window)).alias("age"),
    )
    is_spike = (F.col("payments") >= min_payments) & (
        F.col("payments") * baseline_days > F.col("before") * factor
    )
    spikes = materialize(daily_stats.filter(is_spike & (F.col("age") >= baseline_days)))

    keys = ["shop_id", "pay_date"]
    spike_payments = prune_if_broadcastable(
        drop_null_timestamps(payments).withColumn("pay_date", event_date()),
        spikes,
        keys,
    )
    payers = spike_payments.groupBy(keys).agg(
        F.count_distinct("user_id").alias("payers")
    )
    baseline = F.col("before") / baseline_days
    return spikes.join(payers, keys).select(
        *keys,
        "payments",
        "payers",
        baseline.alias("baseline"),
        F.try_divide("payments", baseline).alias("ratio")
    )
