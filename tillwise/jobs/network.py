"""Graph and co-occurrence jobs over shops linked by shared payers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import network
from tillwise.sources.marketplace import Marketplace, Source


def shared_payer_neighbours(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Find each shop's `n` most similar shops by payer overlap."""
    data = Marketplace.open(spark, source)
    return network.find_similar_shops(data.payments, data.shops, n)


def shop_trade_areas(
    spark: SparkSession,
    source: Source,
    *,
    min_shared: int = 3,
    min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group shops into trade areas based only on shared payers."""
    data = Marketplace.open(spark, source)
    return network.find_trade_areas(
        data.payments, data.shops, min_shared, min_similarity
    )


def loyal_core(
    spark: SparkSession, source: Source, *, min_shops: int = 3, min_users: int = 10
) -> DataFrame:
    """Find the bipartite core: users with at least `min_shops` core shops, shops with at least `min_users` core users."""
    data = Marketplace.open(spark, source)
    return network.find_loyal_core(data.payments, data.shops, min_shops, min_users)


def frequent_shop_sets(
    spark: SparkSession, source: Source, *, min_users: int = 10
) -> DataFrame:
    """Mine frequent itemsets of shops sharing at least `min_users` payers, as candidates for joint offers."""
    data = Marketplace.open(spark, source)
    return network.find_frequent_itemsets(data.payments, data.shops, min_users)
