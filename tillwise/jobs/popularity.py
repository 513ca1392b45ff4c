"""Jobs that compute the popularity index and its underlying spend metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs.defaults import FAST_FOOD, LARGE_CITIES, MILK_TEA
from tillwise.operators import popularity, shop_list, spend
from tillwise.plans.joins import prune_by_broadcast_or_bloom
from tillwise.plans.stages import materialize, run_concurrently
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store


def shop_popularity_all(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded popularity index and its input metrics for every shop with payments."""
    data = Marketplace.open(spark, source)
    scored_shops = popularity.popularity_index(data.payments, data.shops)
    return scored_shops.select(
        "shop_id", "payments", "payers", "avg_spend", "max_spend", "popularity"
    )


def segment_spend_per_payer(
    spark: SparkSession,
    source: Source,
    *,
    cities: Sequence[int] = LARGE_CITIES,
    category: int = MILK_TEA,
) -> DataFrame:
    """Return spend per payer for all popularity ranking candidates, i.e. the segment's shops with payments."""
    data = Marketplace.open(spark, source)
    segment_shops = shop_list.segment(data.shops, cities, [category])
    profile = spend.build_spend_profile(
        prune_by_broadcast_or_bloom(data.payments, segment_shops, "shop_id"),
        segment_shops,
    )
    return profile.select(
        "shop_id",
        "city_name",
        "cate_3_name",
        "per_pay",
        "score",
        "payments",
        "payers",
        "avg_spend",
    )


def popular_shops_per_category(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    cities: Sequence[int] = LARGE_CITIES,
    categories: Sequence[int] = (MILK_TEA, FAST_FOOD),
    n: int = 5,
) -> DataFrame:
    """Publish `popular_shops_<category>` with each category's `n` most popular shops across the given cities."""
    data = Marketplace.open(spark, source)
    store = open_store(spark, target)
    segment_shops = shop_list.segment(data.checked_shops, cities, categories)
    ranked = popularity.most_popular(
        prune_by_broadcast_or_bloom(data.payments, segment_shops, "shop_id"),
        segment_shops,
        n,
        within=["cate_3_code"],
    )
    top_shops = materialize(
        ranked.select(
            "cate_3_code", "place", "shop_id", "city_name", "cate_3_name", "popularity"
        )
    )

    def publish_category(category: int) -> DataFrame:
        return store.publish(
            f"popular_shops_{category}",
            top_shops.filter(F.col("cate_3_code") == category),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, publish_category, sorted(set(categories))),
    )


def popular_shops_per_city(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Precompute the `n` most popular shops for every city and category."""
    data = Marketplace.open(spark, source)
    top_shops = popularity.most_popular(
        data.payments, shop_list.in_local_markets(data.shops), n, shop_list.LOCAL_MARKET
    )
    return top_shops.select(*shop_list.LOCAL_MARKET, "place", "shop_id", "popularity")


def popularity_weight_sweep(
    spark: SparkSession, source: Source, *, n: int = 5, steps: int = 10
) -> DataFrame:
    """Rank each category's top `n` shops as the popularity weighting shifts from spend to rating."""
    data = Marketplace.open(spark, source)
    return popularity.weight_sweep(data.payments, data.shops, n, steps)


def user_shop_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total spend per known user and listed shop."""
    data = Marketplace.open(spark, source)
    return spend.compute_user_spend(data.payments, data.shops)


def shop_top_spenders(spark: SparkSession, source: Source, *, n: int = 3) -> DataFrame:
    """Return each shop's top `n` spenders and their share of its turnover."""
    data = Marketplace.open(spark, source)
    return spend.rank_top_spenders(data.payments, data.shops, n)
