"""Analytics on the payer-shop graph: similar shops, trade areas, the loyal core and frequent itemsets."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.events import distinct_payer_shop_pairs
from tillwise.operators.overlap import NARROW_SHOPS, PayerOverlap
from tillwise.plans.graphs import bipartite_core, connected_components
from tillwise.plans.joins import lookup
from tillwise.plans.stages import IterationCheckpointer, materialize

# Once every basket has at most this many candidate shops left, all their subsets are counted in one final pass.
_MAX_POWERSET_ITEMS = 8


def find_similar_shops(
    payments: DataFrame, shops: DataFrame, n: int, narrow_shops: int = NARROW_SHOPS
) -> DataFrame:
    """Return the `n` most similar shops for each listed shop, by Jaccard similarity of their payers."""
    nearest = PayerOverlap(
        distinct_payer_shop_pairs(payments, shops), narrow_shops
    ).nearest(n)
    return nearest.select(
        "shop_id", "place", "other_shop_id", "shared_payers", "similarity"
    )


def find_trade_areas(
    payments: DataFrame,
    shops: DataFrame,
    min_shared: int,
    min_similarity: Fraction,
    narrow_shops: int = NARROW_SHOPS,
) -> DataFrame:
    """Assign each shop to a trade area: its connected component, identified by the smallest shop ID.

    Two shops share an edge if their payer overlap meets both `min_shared` and `min_similarity`.
    """
    overlap = PayerOverlap(distinct_payer_shop_pairs(payments, shops), narrow_shops)
    edges = materialize(overlap.link_graph(min_shared, min_similarity))
    degrees = edges.groupBy("shop_id").agg(F.sum("links").alias("links"))
    components = connected_components(
        edges.selectExpr("shop_id AS a", "other_shop_id AS b")
    ).toDF("shop_id", "area_id")
    area_sizes = components.groupBy("area_id").agg(
        (F.count("*") + 1).alias("area_shops")
    )
    members = (
        shops.select("shop_id")
        .join(components, "shop_id", "left")
        .join(degrees, "shop_id", "left")
        .selectExpr(
            "shop_id",
            "coalesce(area_id, shop_id) AS area_id",
            "coalesce(links, 0) AS links",
        )
    )
    return lookup(
        members, area_sizes, "area_id", "left", traffic=components
    ).selectExpr("shop_id", "area_id", "coalesce(area_shops, 1) AS area_shops", "links")


def find_loyal_core(
    payments: DataFrame, shops: DataFrame, min_shops: int, min_users: int
) -> DataFrame:
    """Return the users and shops in the bipartite core of the payer-shop graph.

    The core is the largest subgraph in which each user has at least `min_shops` shops and each shop has at least
    `min_users` users.
    """
    edges = materialize(distinct_payer_shop_pairs(payments, shops))
    core = bipartite_core(edges, {"user_id": min_shops, "shop_id": min_users})
    flagged_edges = core.withColumn("in_core", F.lit(True)).unionByName(
        edges.withColumn("in_core", F.lit(False))
    )
    endpoints = flagged_edges.selectExpr(
        "in_core",
        "stack(2, 'user', user_id, 'shop', shop_id) AS (member_kind, member_id)",
    )
    return (
        endpoints.groupBy("member_kind", "member_id")
        .agg(
            F.count_if("in_core").alias("core_ties"),
            F.count_if(~F.col("in_core")).alias("all_ties"),
        )
        .filter("core_ties > 0")
    )


def find_frequent_itemsets(
    payments: DataFrame,
    shops: DataFrame,
    min_users: int,
    narrow_shops: int = NARROW_SHOPS,
) -> DataFrame:
    """Find all sets of two or more listed shops with at least `min_users` payers in common.

    Itemsets are extended in ascending order of shop support, so the most frequent shops, which co-occur with the
    most others, are never used as prefixes. A *branch* holds an itemset (`members`), its higher-support candidate
    extensions (`rest`) and a user count; users with identical branches are aggregated into one row.
    """
    overlap = PayerOverlap(distinct_payer_shop_pairs(payments, shops), narrow_shops)
    checkpointer = IterationCheckpointer()
    branches = _build_initial_branches(overlap, min_users)
    results = []
    while True:
        branches, metrics = checkpointer.keep_measured(
            branches, longest=F.max(F.size("rest"))
        )
        is_final_pass = (metrics["longest"] or 0) <= _MAX_POWERSET_ITEMS
        candidates = (
            _extend_by_all_subsets(branches)
            if is_final_pass
            else _extend_by_one_shop(branches)
        )
        frequent = (
            candidates.groupBy("members")
            .agg(F.sum("users").alias("users"))
            .filter(F.col("users") >= min_users)
        )
        results.append(frequent if is_final_pass else materialize(frequent))
        if is_final_pass:
            break
        merged = (
            candidates.filter("size(rest) > 0")
            .groupBy("members", "rest")
            .agg(F.sum("users").alias("users"))
        )
        branches = lookup(merged, results[-1].select("members"), "members")
    return reduce(DataFrame.union, results).selectExpr(
        "array_join(array_sort(members.shop_id), ',') AS shop_ids",
        "size(members) AS set_size",
        "users",
        "users / array_max(members.payers) AS all_confidence",
    )


def _build_initial_branches(overlap: PayerOverlap, min_users: int) -> DataFrame:
    """Build the branches for single-shop itemsets.

    `rest` contains only shops that form a frequent pair with the starting shop, so its length is bounded by that
    shop's number of pairs in the result.
    """
    # Order shops by payer count, then by ID.
    endpoints = [
        F.struct("payers", "shop_id"),
        F.struct(
            F.col("other_payers").alias("payers"),
            F.col("other_shop_id").alias("shop_id"),
        ),
    ]
    less_frequent = F.least(*endpoints).alias("quieter")
    more_frequent = F.greatest(*endpoints).alias("busier")
    frequent_pairs = overlap.pairs_sharing(min_users).select(
        less_frequent, more_frequent
    )
    candidate_pairs = lookup(
        overlap.ties,
        materialize(frequent_pairs.selectExpr("quieter.shop_id", "*")),
        "shop_id",
    )
    matched_pairs = lookup(
        candidate_pairs.withColumn("shop_id", F.col("busier.shop_id")),
        overlap.ties,
        ["user_id", "shop_id"],
    )
    baskets = matched_pairs.groupBy("user_id", "quieter").agg(
        F.sort_array(F.collect_list("busier")).alias("rest")
    )
    return baskets.groupBy(F.array("quieter").alias("members"), "rest").agg(
        F.count("*").alias("users")
    )


def _extend_by_one_shop(branches: DataFrame) -> DataFrame:
    return branches.selectExpr("*", "posexplode(rest) AS (at, added)").selectExpr(
        "array_append(members, added) AS members",
        "slice(rest, at + 2, size(rest)) AS rest",
        "users",
    )


def _extend_by_all_subsets(branches: DataFrame) -> DataFrame:
    return branches.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(rest)) - 1)) AS choice"
    ).selectExpr(
        "concat(members, filter(rest, (shop, at) -> getbit(choice, at) = 1)) AS members",
        "users",
    )
