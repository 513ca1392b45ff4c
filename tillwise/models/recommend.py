"""Recommend shops that a payer has not paid at yet but is likely to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.events import distinct_payer_shop_pairs
from tillwise.operators.overlap import PayerOverlap
from tillwise.plans.graphs import connected_components
from tillwise.plans.joins import lookup
from tillwise.plans.ranking import (
    ranking_order,
    top_n_per_group,
    with_row_numbers,
    with_running_totals,
)
from tillwise.plans.stages import materialize
from tillwise.plans.timeline import repeat_rows

_RECOMMENDATION_KEY = ["user_id", "shop_id"]


def recommend(history: DataFrame, shops: DataFrame, n: int) -> DataFrame:
    """Recommend the top `n` new shops for each payer in `history`, ranked by `place`.

    Shops are clustered by shared payers. Each shop in a user's history adds one vote to its cluster, which is split
    among the cluster's shops in proportion to their payer counts. Remaining slots fall back to the most popular
    shops, so a user gets fewer than `n` only if no more shops exist.

    Clusters are not truncated, yet users need not be joined to every shop in them: for a user who has paid at d
    shops in a ranking, its first d + n entries always contain the top n new ones.
    """
    overlap = PayerOverlap(distinct_payer_shop_pairs(history, shops))
    user_shops = overlap.ties
    payer_counts = overlap.sizes
    ranked_shops = with_running_totals(
        _cluster_shops(overlap),
        ranking_order("payers"),
        ["circle"],
        rank=F.lit(1),
        all=F.col("payers"),
    )
    ranked_shops = materialize(
        ranked_shops.selectExpr(
            "shop_id", "circle", "rank", "rank_total", "payers / all_total AS share"
        )
    )
    user_cluster_counts = (
        lookup(user_shops, ranked_shops, "shop_id")
        .groupBy("user_id", "circle", "rank_total")
        .count()
    )
    candidate_ranks = repeat_rows(
        user_cluster_counts, F.least(F.col("count") + n, "rank_total"), "rank"
    )
    cluster_candidates = lookup(
        materialize(candidate_ranks),
        ranked_shops.drop("rank_total"),
        ["circle", "rank"],
    )
    cluster_candidates = cluster_candidates.selectExpr(
        *_RECOMMENDATION_KEY, "count * share AS vote"
    )

    popularity_ranks = materialize(
        with_row_numbers(payer_counts, ranking_order("payers"), name="reach").drop(
            "payers"
        )
    )
    candidate_ranks = repeat_rows(
        user_shops.groupBy("user_id").count(), F.col("count") + n, "reach"
    )
    fallback_candidates = lookup(candidate_ranks, popularity_ranks, "reach").select(
        *_RECOMMENDATION_KEY, "reach"
    )

    candidates = cluster_candidates.unionByName(
        fallback_candidates, allowMissingColumns=True
    ).unionByName(user_shops.withColumn("tried", F.lit(True)), allowMissingColumns=True)
    scored = candidates.groupBy(_RECOMMENDATION_KEY).agg(
        F.sum("vote").alias("votes"),
        F.min("reach").alias("reach"),
        F.max("tried").alias("tried"),
    )
    order = [F.desc_nulls_last("votes"), F.asc_nulls_last("reach"), "shop_id"]
    return top_n_per_group(
        scored.filter("tried IS NULL"), ["user_id"], order, n
    ).select("user_id", "place", "shop_id")


def _cluster_shops(overlap: PayerOverlap) -> DataFrame:
    """Return each shop's `payers` and cluster id (`circle`), its connected component in the nearest-neighbour graph.

    Similarity is the exact share of two shops' payers who paid at both, with no cap on the number of shops per user.
    """
    edges = materialize(
        overlap.nearest(1).selectExpr("shop_id AS a", "other_shop_id AS b")
    )
    clusters = connected_components(edges).toDF("shop_id", "circle")
    return overlap.sizes.join(clusters, "shop_id", "left").withColumn(
        "circle", F.coalesce("circle", "shop_id")
    )


def with_hits(recommendations: DataFrame, holdout_payments: DataFrame) -> DataFrame:
    """Flag each recommendation as a `hit` if the user paid at that shop in `holdout_payments`."""
    holdout_pairs = holdout_payments.selectExpr(
        *_RECOMMENDATION_KEY, "true AS hit"
    ).distinct()
    return (
        recommendations.join(holdout_pairs, _RECOMMENDATION_KEY, "left")
        .select(*recommendations.columns, "hit")
        .fillna({"hit": False})
    )
