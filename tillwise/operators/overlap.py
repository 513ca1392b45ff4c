"""Exact shared-payer counts for shop pairs, avoiding a pair explosion for very active users.

Most users are *narrow* (low-degree): they pay at few shops, so enumerating their shop pairs takes bounded work per
user. Pairs are never fully enumerated for *wide* (high-degree) users, who are looked up for existing candidate
pairs instead. They generate additional pairs only between shops that could qualify on wide payers alone, with a few
representatives for each group of shops that have identical wide payers. Prefix filtering on the least frequent
wide payers finds every qualifying pair, and pairs are evaluated in the join stage so rejects are never shuffled.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import sum_or_zero
from tillwise.plans.graphs import connected_components
from tillwise.plans.joins import lookup, get_shuffle_partitions
from tillwise.plans.ranking import ranking_order, top_n_per_group
from tillwise.plans.stages import materialize, materialize_with_metrics

# Users with more shops than this are treated as wide. Affects performance only, not results.
NARROW_SHOPS = 64
# Maximum number of wide payers for which a shop stores them in an array. Also affects performance only.
LISTED_PAYERS = 256

_SHOP_PAIR_KEY = ["shop_id", "other_shop_id"]


class PayerOverlap:
    """Payer overlap queries over `ties`, the distinct (`user_id`, `shop_id`) edges. `sizes` holds `payers` per shop.

    Each pair (`shop_id`, `other_shop_id`) includes both shops' payer counts (`payers`, `other_payers`), the size
    of their intersection (`shared_payers`) and their Jaccard `similarity`.
    """

    def __init__(self, ties: DataFrame, narrow_shops: int = NARROW_SHOPS):
        self.ties = self._narrow_ties = materialize(ties)
        self.sizes = materialize(
            self.ties.groupBy("shop_id").agg(F.count("*").alias("payers"))
        )
        wide_users, metrics = materialize_with_metrics(
            self.ties.groupBy("user_id").count().filter(F.col("count") > narrow_shops),
            users=F.count("*"),
        )
        self._has_wide = metrics["users"] > 0
        if self._has_wide:
            flagged_ties = lookup(self.ties, wide_users, "user_id", "left")
            self._narrow_ties = flagged_ties.filter("count IS NULL").drop("count")
            ties_with_degree = materialize(flagged_ties.filter("count IS NOT NULL"))
            self._wide_ties = ties_with_degree.drop("count")
            # Shops with the same signature, a 128-bit hash, have the same wide payers.
            signature = F.array(
                [F.bit_xor(F.xxhash64("user_id", F.lit(seed))) for seed in range(2)]
            ).alias("signature")
            wide_shops = self._wide_ties.groupBy("shop_id").agg(
                F.count("*").alias("wide"), signature
            )
            small_shops = wide_shops.filter(F.col("wide") <= LISTED_PAYERS).select(
                "shop_id"
            )
            payers_by_degree = F.expr(
                "sort_array(collect_list(struct(count, user_id))).user_id AS fans"
            )
            payer_arrays = (
                lookup(ties_with_degree, small_shops, "shop_id")
                .groupBy("shop_id")
                .agg(payers_by_degree)
            )
            self._wide_shops, metrics = materialize_with_metrics(
                wide_shops.join(self.sizes, "shop_id").join(
                    payer_arrays, "shop_id", "left"
                ),
                most=F.max("wide"),
            )
            self._all_listed = metrics["most"] <= LISTED_PAYERS

    def pairs_sharing(self, min_shared: int) -> DataFrame:
        """Return all shop pairs with at least `min_shared` payers in common, with the smaller id first."""
        pair_counts = self._narrow_pairs()
        if self._has_wide:
            eligible = self._wide_shops.filter(F.col("wide") >= min_shared)
            wide_pairs = self._wide_pairs(
                eligible, eligible, F.lit(min_shared), F.expr("shop_id < other_shop_id")
            )
            pair_counts = _merge_max_counts(self._add_wide(pair_counts), wide_pairs)
        return self._measured(pair_counts.filter(F.col("shared_payers") >= min_shared))

    def link_graph(self, min_shared: int, min_similarity: Fraction) -> DataFrame:
        """Return a reduced edge list (`shop_id`, `other_shop_id`) that preserves the connectivity of linked shops.

        Two shops are linked if they meet both thresholds, compared using exact arithmetic. Summing `links` by
        `shop_id` gives each shop's degree in the full graph.
        """

        def is_linked(shared: Column) -> Column:
            is_similar = (
                shared * min_similarity.denominator
                >= _union_size(shared) * min_similarity.numerator
            )
            return (shared >= min_shared) & is_similar

        pair_counts = (
            self._add_wide(self._narrow_pairs())
            if self._has_wide
            else self._narrow_pairs()
        )
        links = self._measured(pair_counts).filter(is_linked(F.col("shared_payers")))
        if not self._has_wide:
            return _symmetrize_pairs(links, "1L AS links")
        overlap_bound = F.expr(
            f"payers * {min_similarity.numerator} DIV {min_similarity.denominator}"
        )
        min_overlap = F.greatest(F.lit(min_shared), overlap_bound)
        narrow_links = links.filter(~is_linked(F.col("shared_wide")))
        return _symmetrize_pairs(narrow_links, "1L AS links").union(
            self._wide_link_graph(is_linked, min_overlap)
        )

    def nearest(self, n: int) -> DataFrame:
        """Return each shop's `n` most similar shops, ranked by `place`, among those it shares a payer with."""
        pair_counts = _symmetrize_pairs(self._narrow_pairs(), "shared_payers")
        if not self._has_wide:
            return self._best(pair_counts, n)

        # With a single shared payer, similarity falls as the other shop's size grows. Only a wide user's
        # smallest shops can therefore reach the top n through that user alone.
        size_order = ["payers", "shop_id"]
        not_self = F.expr("shop_id <> other_shop_id")
        ties_with_size = lookup(
            self._wide_ties, self._wide_shops.select("shop_id", "payers"), "shop_id"
        )
        smallest_shops = _alias_as_other(
            top_n_per_group(ties_with_size, ["user_id"], size_order, n + 1),
            "shop_id",
            keep="user_id",
        )
        seed_pairs = (
            lookup(self._wide_ties, smallest_shops, "user_id")
            .filter(not_self)
            .selectExpr(*_SHOP_PAIR_KEY, "0L AS shared_payers")
        )
        initial_top_n = materialize(
            self._best(self._add_wide(_merge_max_counts(pair_counts, seed_pairs)), n)
        )

        # The remaining pairs share multiple wide payers and no narrow ones. They matter only if they could displace
        # the current nth neighbour, and among shops with identical wide payers only the smallest can qualify.
        eligible = self._wide_shops.filter("wide > 1")
        thresholds = initial_top_n.filter(F.col("place") == n).selectExpr(
            "shop_id", "similarity AS bar"
        )
        unresolved = (
            eligible.join(thresholds, "shop_id", "left")
            .fillna(0, ["bar"])
            .filter("wide / payers >= bar")
        )
        candidates = top_n_per_group(eligible, ["signature"], size_order, n + 1)
        max_overlap = F.least("wide", "other_wide")
        min_overlap = F.greatest(F.lit(2), F.floor(F.col("bar") * F.col("payers")))
        wide_pairs = self._wide_pairs(
            unresolved,
            candidates,
            min_overlap,
            not_self & (max_overlap / _union_size(max_overlap) >= F.col("bar")),
        )
        return self._best(
            _merge_max_counts(
                initial_top_n,
                _top_n_by_similarity(
                    _with_similarity(wide_pairs).filter("similarity >= bar"), n
                ),
            ),
            n,
        )

    def _narrow_pairs(self) -> DataFrame:
        """Count shared narrow payers per shop pair, smaller id first. Each basket has at most `narrow_shops` shops."""
        baskets = self._narrow_ties.groupBy("user_id").agg(
            F.sort_array(F.collect_list("shop_id")).alias("shops")
        )
        pairs = baskets.selectExpr(
            "shops", "posexplode(shops) AS (at, shop_id)"
        ).selectExpr(
            "shop_id", "explode(slice(shops, at + 2, size(shops))) AS other_shop_id"
        )
        return pairs.groupBy(_SHOP_PAIR_KEY).agg(F.count("*").alias("shared_payers"))

    def _add_wide(self, pairs: DataFrame) -> DataFrame:
        """Add shared wide payers (`shared_wide`) to the counts in `pairs`, probing from the shop with fewer of them."""
        pairs = materialize(pairs)
        wide_counts = self._wide_shops.select("shop_id", "wide")
        wide_pairs = lookup(
            lookup(pairs, wide_counts, "shop_id"),
            _alias_as_other(wide_counts),
            "other_shop_id",
            traffic=pairs,
        )
        probes = wide_pairs.selectExpr(
            *_SHOP_PAIR_KEY,
            "IF(wide <= other_wide, shop_id, other_shop_id) AS fewer",
            "IF(wide <= other_wide, other_shop_id, shop_id) AS more",
        )
        probes = lookup(
            materialize(probes),
            self._wide_ties.withColumnRenamed("shop_id", "fewer"),
            "fewer",
        )
        matches = lookup(
            probes,
            self._wide_ties.withColumnRenamed("shop_id", "more"),
            ["user_id", "more"],
        )
        return (
            matches.selectExpr(
                *_SHOP_PAIR_KEY, "1L AS shared_payers", "1L AS shared_wide"
            )
            .unionByName(pairs, allowMissingColumns=True)
            .groupBy(_SHOP_PAIR_KEY)
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in ("shared_payers", "shared_wide")
                )
            )
        )

    def _wide_link_graph(
        self, is_linked: Callable[[Column], Column], min_overlap: Column
    ) -> DataFrame:
        """Build the `link_graph` for links that qualify on wide payers alone.

        Shops with the same wide payers and size form an equivalence class. Two classes are linked fully or not at
        all, so each is represented by its smallest shop id, and its links are counted rather than enumerated. The
        first pass keeps each shop's smallest neighbour id; the second adds one edge per linked pair of components.
        """
        class_key = ["signature", "wide", "payers"]
        eligible = self._wide_shops.withColumn("other_payers", F.col("wide")).filter(
            is_linked(F.col("wide"))
        )
        agg_exprs = [
            F.min("shop_id").alias("shop_id"),
            F.count("*").alias("twins"),
            F.first("fans").alias("fans"),
        ]
        representatives = materialize(eligible.groupBy(class_key).agg(*agg_exprs))

        def find_links(shops: DataFrame, pair_filter: Column) -> DataFrame:
            is_candidate = pair_filter & is_linked(F.least("wide", "other_wide"))
            return self._wide_pairs(shops, shops, min_overlap, is_candidate).filter(
                is_linked(F.col("shared_payers"))
            )

        degree = F.expr("sum(other_twins) - count_if(shop_id = other_shop_id) AS links")
        neighbour_stats = materialize(
            find_links(representatives, F.lit(True))
            .groupBy("shop_id")
            .agg(degree, F.min("other_shop_id").alias("b"))
        )
        seed_edges = neighbour_stats.selectExpr("shop_id AS a", "b")
        components = connected_components(seed_edges).toDF("shop_id", "group")
        labelled = representatives.join(neighbour_stats, "shop_id").join(
            components, "shop_id", "left"
        )
        labelled = materialize(
            labelled.withColumn("group", F.coalesce("group", "shop_id"))
        )
        component_edges = (
            find_links(labelled, F.col("group") < F.col("other_group"))
            .select("group", "other_group")
            .distinct()
        )
        member_edges = lookup(
            eligible,
            labelled.selectExpr(*class_key, "shop_id AS other_shop_id", "links"),
            class_key,
        )
        return member_edges.select(*_SHOP_PAIR_KEY, "links").union(
            seed_edges.union(component_edges).withColumn("links", F.lit(0))
        )

    def _wide_pairs(
        self,
        shops: DataFrame,
        other_shops: DataFrame,
        min_overlap: Column,
        pair_filter: Column,
    ) -> DataFrame:
        """Return distinct pairs of `shops` and `other_shops` that meet `pair_filter` and `min_overlap` wide payers.

        Prefix filtering: sharing k of w wide payers implies sharing one of the w - k + 1 least frequent. Array pairs
        are emitted only at their first shared payer, avoiding a shuffle. Shops without an array use a join and count.
        """
        shops = shops.drop("signature").withColumn("needed", min_overlap)
        other_shops = other_shops.drop("signature")
        prefix_payers = shops.selectExpr(
            "*",
            "explode(slice(fans, 1, int(greatest(wide - needed + 1, 0)))) AS user_id",
        )
        intersection = F.array_intersect("fans", "other_fans")
        candidates = _join_on_user(
            prefix_payers, other_shops.selectExpr("*", "explode(fans) AS user_id")
        )
        pairs = candidates.filter(
            pair_filter & (F.get(intersection, 0) == F.col("user_id"))
        )
        pairs = pairs.withColumn(
            "shared_payers", F.size(intersection).cast("long")
        ).drop("user_id", "fans", "other_fans")
        if not self._all_listed:
            has_no_array = F.col("fans").isNull()
            for join_sides in [
                (shops.filter(has_no_array), other_shops),
                (shops.filter(~has_no_array), other_shops.filter(has_no_array)),
            ]:
                candidates = _join_on_user(
                    *(
                        lookup(self._wide_ties, side.drop("fans"), "shop_id")
                        for side in join_sides
                    )
                ).drop("user_id")
                pairs = pairs.unionByName(
                    candidates.filter(pair_filter)
                    .groupBy(candidates.columns)
                    .agg(F.count("*").alias("shared_payers"))
                )
        return pairs.filter("shared_payers >= needed")

    def _measured(self, pair_counts: DataFrame) -> DataFrame:
        with_sizes = lookup(pair_counts, self.sizes, "shop_id", traffic=self.ties)
        with_sizes = lookup(
            with_sizes,
            _alias_as_other(self.sizes),
            "other_shop_id",
            traffic=_alias_as_other(self.ties, "shop_id"),
        )
        return _with_similarity(with_sizes)

    def _best(self, pair_counts: DataFrame, n: int) -> DataFrame:
        return _top_n_by_similarity(self._measured(pair_counts), n)


def _with_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "similarity", F.col("shared_payers") / _union_size(F.col("shared_payers"))
    )


def _top_n_by_similarity(pairs: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["shop_id"], ranking_order("similarity", "other_shop_id"), n
    )


def _join_on_user(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join shops on `user_id`, prefixing the remaining columns of `right` with `other_`."""
    left = materialize(left)
    right_columns = [name for name in right.columns if name != "user_id"]
    # The join has a high fan-out, so repartition even a small input across all tasks.
    repartitioned = left.repartition(get_shuffle_partitions(left), "shop_id")
    return lookup(
        repartitioned,
        materialize(_alias_as_other(right, *right_columns, keep="user_id")),
        "user_id",
        traffic=left,
    )


def _union_size(shared: Column) -> Column:
    """Return the number of users who paid at either shop of a pair, given how many paid at both."""
    return F.col("payers") + F.col("other_payers") - shared


def _alias_as_other(
    rows: DataFrame, *columns: str, keep: str | None = None
) -> DataFrame:
    """Select `columns` (all by default) with an `other_` prefix, plus the optional `keep` column unchanged."""
    renamed = [f"{column} AS other_{column}" for column in columns or rows.columns]
    return rows.selectExpr(*renamed, *([keep] if keep else []))


def _symmetrize_pairs(pairs: DataFrame, measure: str) -> DataFrame:
    both_directions = "stack(2, shop_id, other_shop_id, other_shop_id, shop_id) AS (shop_id, other_shop_id)"
    return pairs.selectExpr(both_directions, measure)


def _merge_max_counts(counts: DataFrame, other_counts: DataFrame) -> DataFrame:
    """Deduplicate pairs by maximum `shared_payers`. If one input has a partial count, the other has the full one."""
    combined = counts.select(*_SHOP_PAIR_KEY, "shared_payers").union(
        other_counts.select(*_SHOP_PAIR_KEY, "shared_payers")
    )
    return combined.groupBy(_SHOP_PAIR_KEY).agg(
        F.max("shared_payers").alias("shared_payers")
    )
