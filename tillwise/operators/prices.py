"""Shop price history, derived from the shop list and its change log.

Changes and payments can be heavily skewed towards one shop, so changes are partitioned by shop and day, and payments
by shop and hour. Windows that span a whole shop sort only one summary row per day or hour.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date, month_start, time_bucket
from tillwise.functions.measures import sum_or_zero, turnover
from tillwise.operators.events import count_by_shop_and_date, drop_null_timestamps
from tillwise.operators.shop_list import unedited_state
from tillwise.plans.joins import lookup
from tillwise.plans.sizing import estimate_task_count
from tillwise.plans.stages import materialize


def resolve_price_changes(changes: DataFrame) -> DataFrame:
    """Return each shop's `price` effective from `time_stamp`, null if deleted. Ties go to the highest `change_id`."""
    price = F.max_by(
        F.when(~F.col("is_deleted"), F.col("per_pay")),
        F.coalesce("change_id", F.lit(0)),
    )
    return changes.groupBy("shop_id", F.col("changed_at").alias("time_stamp")).agg(
        price.alias("price")
    )


def build_price_history(shops: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered price periods per shop, from `valid_from` to `valid_to` (exclusive).

    The initial list price has a null start and the current price a null end. Periods without a price are omitted.
    """
    price_events = resolve_price_changes(unedited_state(shops).unionByName(changes))
    price_events = price_events.withColumn(
        "day", F.coalesce(F.unix_date(event_date()), F.lit(-(2**31)))
    )
    intraday_window = Window.partitionBy("shop_id", "day").orderBy("time_stamp")
    shop_window = Window.partitionBy("shop_id").orderBy("day")

    closing_prices = price_events.groupBy("shop_id", "day").agg(
        F.max(F.struct("time_stamp", "price")).alias("last")
    )
    opening_prices = closing_prices.select(
        "shop_id", "day", F.lag("last.price").over(shop_window).alias("opening")
    )
    previous_price = F.when(
        F.row_number().over(intraday_window) == 1, F.col("opening")
    ).otherwise(F.lag("price").over(intraday_window))
    transitions = materialize(
        price_events.join(opening_prices, ["shop_id", "day"])
        .withColumn("before", previous_price)
        .filter("price IS DISTINCT FROM before")
        .select(price_events.columns)
    )

    daily_summary = transitions.groupBy("shop_id", "day").agg(
        F.min("time_stamp").alias("first"), F.count("price").alias("started")
    )
    day_boundaries = daily_summary.select(
        "shop_id",
        "day",
        F.lead("first").over(shop_window).alias("next_day_turn"),
        (F.sum("started").over(shop_window) - F.col("started")).alias(
            "earlier_periods"
        ),
    )
    periods = transitions.join(day_boundaries, ["shop_id", "day"]).select(
        "shop_id",
        (F.col("earlier_periods") + F.count("price").over(intraday_window))
        .cast("int")
        .alias("period_no"),
        F.col("price").alias("per_pay"),
        F.col("time_stamp").alias("valid_from"),
        F.coalesce(F.lead("time_stamp").over(intraday_window), "next_day_turn").alias(
            "valid_to"
        ),
    )
    return periods.filter("per_pay IS NOT NULL")


def turnover_at_price_in_force(
    payments: DataFrame, shops: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute monthly turnover per shop at both the price in effect at payment time and the list price."""
    # Wrap the price in a struct to distinguish a change to a null price from no change.
    price_events = resolve_price_changes(changes).select(
        "shop_id", "time_stamp", F.struct("price").alias("edit")
    )
    payment_events = (
        drop_null_timestamps(payments)
        .filter("shop_id IS NOT NULL")
        .selectExpr("shop_id", "time_stamp", "1L AS paid")
    )
    num_partitions = estimate_task_count(payments, changes)
    timeline = (
        price_events.unionByName(payment_events, allowMissingColumns=True)
        .withColumn("hour", time_bucket(F.col("time_stamp"), timedelta(hours=1)))
        .repartition(num_partitions, "shop_id", "hour")
        .withColumn("month_start", month_start())
    )

    running_frame = (Window.unboundedPreceding, 0)
    hour_window = Window.partitionBy("shop_id", "hour").orderBy(
        "time_stamp", F.asc_nulls_first("paid")
    )
    hourly_summary = (
        timeline.withColumn(
            "edit",
            F.last("edit", ignorenulls=True).over(
                hour_window.rowsBetween(*running_frame)
            ),
        )
        .groupBy("shop_id", "hour", "month_start")
        .agg(
            F.sum("paid").alias("paid"),
            F.expr("sum(paid) FILTER (WHERE edit IS NULL)").alias("at_opening"),
            F.expr("sum(paid) FILTER (WHERE edit.price IS NOT NULL)").alias(
                "priced_later"
            ),
            F.expr("sum(paid * edit.price)").alias("earned_later"),
            F.expr(
                "IF(count(edit) > 0, named_struct('price', max_by(edit.price, time_stamp)), NULL)"
            ).alias("closing"),
        )
    )

    prior_hours_window = (
        Window.partitionBy("shop_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_opening_price = (
        hourly_summary.repartition(num_partitions, "shop_id")
        .withColumn(
            "inherited", F.last("closing", ignorenulls=True).over(prior_hours_window)
        )
        .filter("paid IS NOT NULL")
        .join(shops.select("shop_id", "per_pay"), "shop_id", "left")
        .withColumn(
            "opening", F.expr("IF(inherited IS NULL, per_pay, inherited.price)")
        )
    )
    priced_count = sum_or_zero("priced_later") + sum_or_zero(
        F.expr("IF(opening IS NULL, 0, at_opening)")
    )
    monthly_totals = with_opening_price.groupBy(
        "shop_id", "month_start", "per_pay"
    ).agg(
        F.sum("paid").alias("payments"),
        (F.sum("paid") - priced_count).alias("unpriced"),
        (
            sum_or_zero("earned_later") + sum_or_zero(F.expr("at_opening * opening"))
        ).alias("turnover"),
    )
    return monthly_totals.select(
        "shop_id",
        "month_start",
        "payments",
        "unpriced",
        "turnover",
        turnover().alias("list_turnover"),
    )


def compute_price_response(
    payments: DataFrame, shops: DataFrame, changes: DataFrame, window_days: int
) -> DataFrame:
    """Compare payment counts around each date on which a shop's opening and closing prices are positive and differ.

    Payments are counted over `window_days` on each side. A day is observed only if the marketplace has a payment on
    it; `days_before` and `days_after` count those days. `elasticity` is the arc (midpoint) price elasticity of
    payments per observed day. It is null if either side has no observed days, and is unreliable when `has_overlap`
    is true, meaning that the window contains another price change for the shop.
    """
    closing_prices = (
        resolve_price_changes(unedited_state(shops).unionByName(changes))
        .groupBy("shop_id", event_date().alias("day"))
        .agg(F.max(F.struct("time_stamp", "price")).price.alias("new_price"))
    )
    shop_window = Window.partitionBy("shop_id").orderBy(F.unix_date("day"))
    # Only the initial record from the shop list has a null date, so it sorts first.
    history_columns = {
        "old_price": F.lag("new_price").over(shop_window),
        "is_listed": F.first("day").over(shop_window).isNull(),
    }
    transitions = closing_prices.withColumns(history_columns).filter(
        "day IS NOT NULL AND old_price IS DISTINCT FROM new_price"
    )
    daily_payments = materialize(
        count_by_shop_and_date(drop_null_timestamps(payments), "paid", "day")
    )

    def sum_over_range(amount: Column, start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum(amount).over(shop_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        )

    window_metrics = {
        "payments_before": sum_over_range(F.col("paid"), -window_days, -1),
        "payments_after": sum_over_range(F.col("paid"), 1, window_days),
        "has_overlap": sum_over_range(
            F.col("paid").isNull().cast("int"), -window_days, window_days
        )
        > 1,
    }
    comparison = transitions.unionByName(
        daily_payments, allowMissingColumns=True
    ).withColumns(window_metrics)
    comparison = lookup(
        comparison.filter("old_price > 0 AND new_price > 0"),
        _count_observed_days(daily_payments, window_days),
        "day",
        "left",
        transitions,
    )
    rates = [
        F.try_divide(f"payments_{side}", f"days_{side}") for side in ("before", "after")
    ]
    return comparison.fillna(0, ["days_before", "days_after"]).select(
        "shop_id",
        F.col("day").alias("change_date"),
        *(
            "is_listed",
            "old_price",
            "new_price",
            "days_before",
            "payments_before",
            "days_after",
            "payments_after",
        ),
        "has_overlap",
        F.try_divide(
            _midpoint_change(*rates),
            _midpoint_change(F.col("old_price"), F.col("new_price")),
        ).alias("elasticity"),
    )


def _count_observed_days(daily_payments: DataFrame, window_days: int) -> DataFrame:
    """Count the dates with payments in the `window_days` before and after each `day` within range of such a date."""
    day_offsets = (
        daily_payments.select("day")
        .distinct()
        .selectExpr("day", f"explode(sequence(-{window_days}, {window_days})) AS shift")
    )
    return day_offsets.groupBy(F.date_add("day", "shift").alias("day")).agg(
        F.expr("count_if(shift > 0) AS days_before"),
        F.expr("count_if(shift < 0) AS days_after"),
    )


def _midpoint_change(before: Column, after: Column) -> Column:
    return F.try_divide(after - before, after / 2 + before / 2)
