"""Machine learning jobs. Actual outcomes are returned alongside predictions where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.calendar import is_in_date_range, event_date
from tillwise.jobs.defaults import NOVEMBER_FIRST, NOVEMBER_LAST, OCTOBER_FIRST
from tillwise.models import (
    churn,
    conversion,
    forecast,
    ratings,
    recommend,
    rhythms,
    rings,
)
from tillwise.operators.events import listed
from tillwise.operators.popularity import popularity_index
from tillwise.sources.marketplace import Marketplace, Source


def forecast_shop_payments(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2016, 11, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast each shop's daily payments using only the payment history before `first_day`."""
    data = Marketplace.open(spark, source)
    forecasts = forecast.forecast_payments(data.payments, data.shops, first_day, days)
    return forecast.with_actuals_and_baseline(forecasts, data.payments, first_day, days)


def predict_payer_churn(
    spark: SparkSession, source: Source, *, month: date = OCTOBER_FIRST
) -> DataFrame:
    """Predict the probability that each payer in `month` makes no payment the next month, for win-back campaigns."""
    data = Marketplace.open(spark, source)
    predictions = churn.predict_churn(data.payments, data.views, month)
    return predictions.withColumnRenamed("pay_days", f"{month:%B}_days".lower())


def predict_view_conversion(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = NOVEMBER_FIRST,
    last_day: date = date(2016, 11, 29),
) -> DataFrame:
    """Predict the probability that a user's first view of a shop each day converts to a payment within 24 hours."""
    data = Marketplace.open(spark, source)
    return conversion.predict_conversion(
        data.payments, data.views, data.shops, first_day, last_day
    )


def recommend_shops(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = NOVEMBER_FIRST,
    last_day: date = NOVEMBER_LAST,
    n: int = 5,
) -> DataFrame:
    """Recommend new shops to users who paid before `first_day`, flagging a hit if they paid there by `last_day`."""
    data = Marketplace.open(spark, source)
    recommendations = recommend.recommend(
        data.payments.filter(event_date() < first_day), data.shops, n
    )
    return recommend.with_hits(
        recommendations, data.payments.filter(is_in_date_range(first_day, last_day))
    )


def cluster_shop_rhythms(
    spark: SparkSession, source: Source, *, clusters: int = 4
) -> DataFrame:
    """Cluster shops by hourly payment profile, e.g. into breakfast and late-night shops."""
    data = Marketplace.open(spark, source)
    return rhythms.cluster_hourly_profiles(data.payments, data.shops, clusters)


def estimate_missing_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return a rating for every shop, imputing missing or invalid ones so those shops can get a popularity index."""
    data = Marketplace.open(spark, source)
    return ratings.estimate_scores(data.payments, data.views, data.shops)


def popularity_with_estimated_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the popularity index for every shop with payments, imputing missing or invalid ratings."""
    data = Marketplace.open(spark, source)
    scores = ratings.estimate_scores(data.payments, data.views, data.shops)
    rated_shops = listed(scores, data.shops, "per_pay").selectExpr(
        "shop_id",
        "per_pay",
        "filled_score AS score",
        "known_score IS NULL AS is_estimated",
    )
    return popularity_index(data.payments, rated_shops).select(
        "shop_id", "score", "is_estimated", "popularity"
    )


def detect_rank_gaming(
    spark: SparkSession, source: Source, *, min_accounts: int = 3
) -> DataFrame:
    """Detect fraud rings of accounts making coordinated payments and measure how much they inflate shop rankings."""
    data = Marketplace.open(spark, source)
    return rings.build_ring_report(data.payments, data.views, data.shops, min_accounts)
