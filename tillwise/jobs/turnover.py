"""Jobs that compute shop turnover metrics and trends."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import activity, shop_list, trends, turnover
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store


def shop_turnover_all(spark: SparkSession, source: Source) -> DataFrame:
    """Compute turnover and its averages per trading day and per day with views for every shop with payments."""
    data = Marketplace.open(spark, source)
    return turnover.shop_turnover(data.payments, data.views, data.shops)


def turnover_per_view_day_leaders(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Return the top `n` shops by turnover per day with views. The retention report tracks these shops."""
    data = Marketplace.open(spark, source)
    top_shops = turnover.top_daily_turnover(
        data.payments, data.shops, n, days_from=data.views
    )
    return top_shops.selectExpr(
        "place",
        "shop_id",
        "turnover",
        "active_days AS view_days",
        "daily_turnover AS per_view_day",
    )


def turnover_concentration(
    spark: SparkSession, source: Source, *, tier_a_pct: int = 80, tier_b_pct: int = 95
) -> DataFrame:
    """Measure turnover concentration, assigning each shop with turnover to tier A, B or C (ABC analysis)."""
    data = Marketplace.open(spark, source)
    return turnover.concentration(data.payments, data.shops, tier_a_pct, tier_b_pct)


def local_market_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rank and market share of each shop with turnover within its city and category."""
    data = Marketplace.open(spark, source)
    return turnover.market_shares(
        data.payments, shop_list.in_local_markets(data.shops), shop_list.LOCAL_MARKET
    )


def monthly_turnover_leaderboard(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return each month's top `n` shops by turnover per trading day, with their previous month's rank."""
    data = Marketplace.open(spark, source)
    return trends.build_monthly_leaderboard(data.payments, data.shops, n)


def shop_turnover_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each shop's monthly turnover."""
    data = Marketplace.open(spark, source)
    return trends.compute_turnover_growth(data.payments, data.shops)


def rolling_week_turnover(
    spark: SparkSession, source: Source, *, span_days: int = 7
) -> DataFrame:
    """Compute each shop's turnover per trading day and spend per payer over a rolling `span_days` window."""
    data = Marketplace.open(spark, source)
    return trends.compute_rolling_turnover(data.payments, data.shops, span_days)


def daily_payment_spikes(
    spark: SparkSession,
    source: Source,
    *,
    baseline_days: int = 28,
    factor: int = 3,
    min_payments: int = 10
) -> DataFrame:
    """Detect days on which a shop's payment count far exceeds its recent baseline."""
    data = Marketplace.open(spark, source)
    return trends.detect_payment_spikes(
        data.payments, data.shops, baseline_days, factor, min_payments
    )


def shop_daily_activity(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Publish `shop_days` for downstream reports: payments, views, user counts and turnover per shop and date."""
    data = Marketplace.open(spark, source)
    daily_activity = activity.aggregate_daily_shop_activity(
        data.payments, data.views, data.checked_shops
    )
    return open_store(spark, target).publish("shop_days", daily_activity)


def city_category_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate marketplace activity by city and food category, with subtotals and a grand total."""
    data = Marketplace.open(spark, source)
    return activity.aggregate_by_city_and_category(
        data.payments, data.views, data.shops
    )


def weekday_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each food category's views and payments by weekday and hour."""
    data = Marketplace.open(spark, source)
    return activity.build_weekday_hour_profile(data.payments, data.views, data.shops)
