"""Page-view analytics jobs: traffic, viewer retention, conversion and navigation between shops."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.defaults import OCTOBER_FIRST, OCTOBER_LAST
from tillwise.operators import browsing, retention, turnover, views
from tillwise.sources.marketplace import Marketplace, Source


def views_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Count views and viewers per shop by calendar day, week and month, with sortable date keys."""
    data = Marketplace.open(spark, source)
    return views.views_by_period(data.views, data.shops)


def one_shop_views(
    spark: SparkSession, source: Source, *, shop_id: int = 1197
) -> DataFrame:
    """Return one shop's daily, weekly and monthly views as gap-filled time series for charting."""
    data = Marketplace.open(spark, source)
    return views.view_series(views.of_shop(data.views, shop_id), data.shops)


def viewed_shop_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all viewed shops by view count, with city and spend per payer, including shops with no payments."""
    data = Marketplace.open(spark, source)
    return views.view_ranking(data.payments, data.views, data.shops)


def crawler_adjusted_views(
    spark: SparkSession, source: Source, *, n: int = 50, crawler_shops: int = 20
) -> DataFrame:
    """Return the top shops by deduplicated views, excluding crawlers (users viewing `crawler_shops` shops in a day)."""
    data = Marketplace.open(spark, source)
    return views.crawler_adjusted_ranking(data.views, data.shops, n, crawler_shops)


def viewer_retention_top_three(
    spark: SparkSession,
    source: Source,
    *,
    base_day: date = OCTOBER_FIRST,
    last_day: date = OCTOBER_LAST,
    n: int = 3
) -> DataFrame:
    """Compute daily retention and churn of the base-day viewer cohort for the top shops by daily turnover."""
    data = Marketplace.open(spark, source)
    top_shops = turnover.top_daily_turnover(data.payments, data.shops, n)
    cohort_retention = retention.user_retention(
        data.during(base_day, last_day).views, top_shops, base_day, last_day
    )
    return cohort_retention.withColumnRenamed("event_date", "view_date")


def view_volume_retention(
    spark: SparkSession,
    source: Source,
    *,
    base_day: date = OCTOBER_FIRST,
    last_day: date = OCTOBER_LAST
) -> DataFrame:
    """Compute each shop's daily views as a percentage of its base-day views, using the retention report's metric.

    Shops with no views on the base day are included with a null percentage.
    """
    data = Marketplace.open(spark, source).during(base_day, last_day)
    daily_views = retention.daily_activity(data.views, data.shops, base_day, last_day)
    return retention.against_base_day(daily_views, base_day).selectExpr(
        "shop_id", "event_date AS view_date", "events AS views", "retention_pct"
    )


def viewer_return_rates(
    spark: SparkSession, source: Source, *, after_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute day-N viewer retention per shop and date, by default after 1, 7 and 30 days."""
    data = Marketplace.open(spark, source)
    return retention.return_rates(data.views, data.shops, after_days)


def view_to_pay_conversion(
    spark: SparkSession, source: Source, *, within_hours: int = 24
) -> DataFrame:
    """Compute the view-to-payment conversion rate and time to conversion per shop and month."""
    data = Marketplace.open(spark, source)
    return browsing.compute_monthly_conversion(
        data.payments, data.views, data.shops, timedelta(hours=within_hours)
    )


def next_viewed_shops(
    spark: SparkSession, source: Source, *, n: int = 3, within_minutes: int = 30
) -> DataFrame:
    """Find each shop's closest competitors by ranking the shops its viewers most often open next."""
    data = Marketplace.open(spark, source)
    return browsing.rank_next_shops(
        browsing.count_shop_transitions(
            data.views, data.shops, timedelta(minutes=within_minutes)
        ),
        n,
    )


def shop_browse_rank(
    spark: SparkSession,
    source: Source,
    *,
    within_minutes: int = 30,
    damping: float = 0.85,
    tolerance: float = 0.001
) -> DataFrame:
    """Compute each shop's PageRank over the graph of page-view transitions between shops."""
    data = Marketplace.open(spark, source)
    transitions = browsing.count_shop_transitions(
        data.views, data.shops, timedelta(minutes=within_minutes)
    )
    return browsing.compute_shop_page_rank(transitions, data.shops, damping, tolerance)
