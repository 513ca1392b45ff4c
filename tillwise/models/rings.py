"""Detect fraud rings: groups of accounts that coordinate payments to inflate shop rankings.

Unrelated users occasionally visit a shop at the same time, but coordinated accounts share runs of consecutive
visits in the same hours. Candidates are therefore grouped by run, which avoids pairwise comparisons that would not
scale to busy shops. Runs also occur by chance, so each is extended until it is statistically significant, which
takes more visits in a larger starting group. A group is reported only if most of its visits are joint visits.
"""

from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import time_bucket
from tillwise.functions.measures import popularity_index, turnover
from tillwise.operators.events import drop_null_keys, listed
from tillwise.operators.spend import (
    build_spend_profile_from_counts,
    count_user_payments,
)
from tillwise.plans.graphs import connected_components
from tillwise.plans.joins import (
    lookup,
    prune_if_broadcastable,
    prune_by_broadcast_or_bloom,
)
from tillwise.plans.ranking import ranking_order, top_n_per_group, with_row_numbers
from tillwise.plans.sizing import estimate_task_count
from tillwise.plans.stages import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Visits in the same or adjacent time slots are treated as joint visits.
_SLOT_DURATION = timedelta(minutes=30)
# Consecutive slots per partitioning bucket. One task counts a shop's hourly visitors for the whole bucket.
_SLOTS_PER_BUCKET = 16
# Minimum number of consecutive joint visits required to flag a run.
_MIN_RUN_LENGTH = 3
# Accepted probability that an unrelated account matches a flagged run, and that legitimate payers at a shop form one.
_FALSE_POSITIVE_RATE = 0.001
# Minimum fraction of a ring's visits to its shops that must be joint visits.
_JOINT_SHARE = 0.5

_USER_SHOP_KEY = ["user_id", "shop_id"]
_RANK_COLUMNS = [
    "turnover_place",
    "turnover_fair_place",
    "popularity_place",
    "popularity_fair_place",
]


def build_ring_report(
    payments: DataFrame, views: DataFrame, shops: DataFrame, min_accounts: int
) -> DataFrame:
    """Return `find_rings` rows for listed shops, with the combined impact of all rings on each shop's ranks.

    The `payments` and `views` columns are counts per account and shop; ring accounts rarely view the shop's page.
    Turnover and popularity ranks are reported both with and without ring payments.
    """
    rings = materialize(find_rings(payments, min_accounts))
    payment_counts = materialize(
        count_user_payments(payments).join(rings, _USER_SHOP_KEY, "left")
    )
    view_counts = (
        prune_if_broadcastable(views, rings, _USER_SHOP_KEY)
        .groupBy(_USER_SHOP_KEY)
        .agg(F.count("*").alias("views"))
    )
    ring_activity = (
        payment_counts.filter("ring_id IS NOT NULL")
        .join(view_counts, _USER_SHOP_KEY, "left")
        .fillna(0, ["views"])
    )
    shop_ranks = materialize(listed(_places(payment_counts, shops), shops, "per_pay"))
    return lookup(ring_activity, shop_ranks, "shop_id", traffic=rings).select(
        *rings.columns,
        "payments",
        "views",
        turnover().alias("turnover_added"),
        *_RANK_COLUMNS,
    )


def find_rings(payments: DataFrame, min_accounts: int) -> DataFrame:
    """Detect rings and return one row per ring, account and shop.

    `joint_visits` counts visits with at least `min_accounts` ring members present. Each ring is identified by its
    smallest user ID and reported with its account count, shop count and `joint_share`.
    """
    num_partitions = estimate_task_count(payments)
    visits = materialize(_sessionize_visits(payments, num_partitions))
    components = connected_components(
        _find_significant_run_edges(visits, min_accounts, num_partitions)
    )
    candidates = components.selectExpr(
        "explode(array(node, component)) AS user_id", "component AS ring_id"
    ).distinct()
    candidate_visits = materialize(
        lookup(
            visits.selectExpr(*_USER_SHOP_KEY, "slot", "slot AS hour"),
            candidates,
            "user_id",
        )
    )

    group_keys = ["ring_id", "shop_id", "hour"]
    hourly_visits = _explode_overlapping_hours(candidate_visits, "hour")
    joint_slot = F.when(F.col("count") >= min_accounts, F.col("slot"))
    members = (
        lookup(hourly_visits, hourly_visits.groupBy(group_keys).count(), group_keys)
        .groupBy("ring_id", *_USER_SHOP_KEY)
        .agg(
            F.count_distinct("slot").alias("visits"),
            F.count_distinct(joint_slot).alias("joint_visits"),
        )
        .filter("joint_visits > 0")
    )
    rings = members.groupBy("ring_id").agg(
        F.count_distinct("user_id").alias("ring_accounts"),
        F.count_distinct("shop_id").alias("ring_shops"),
        F.try_divide(F.sum("joint_visits"), F.sum("visits")).alias("joint_share"),
    )
    return lookup(
        members,
        rings.filter(F.col("joint_share") >= _JOINT_SHARE),
        "ring_id",
        traffic=candidate_visits,
    )


def _sessionize_visits(payments: DataFrame, num_partitions: int) -> DataFrame:
    """Sessionize payments into visits per account and shop, with each visit's start `slot` and that of the `next`."""
    user_shop_window = Window.partitionBy(_USER_SHOP_KEY).orderBy("slot")
    slots = drop_null_keys(payments).select(
        *_USER_SHOP_KEY, time_bucket(F.col("time_stamp"), _SLOT_DURATION).alias("slot")
    )
    slots = slots.repartition(num_partitions, *_USER_SHOP_KEY).distinct()
    visits = slots.withColumn("before", F.lag("slot").over(user_shop_window)).filter(
        "before IS NULL OR slot > before + 1"
    )
    return visits.select(
        *_USER_SHOP_KEY, "slot", F.lead("slot").over(user_shop_window).alias("next")
    )


def _find_significant_run_edges(
    visits: DataFrame, min_accounts: int, num_partitions: int
) -> DataFrame:
    """Return an edge from each account `a` in a statistically significant run to the run's smallest user ID `b`.

    Runs start from each hour's visitors, counted in `crowd`. Every iteration splits them by the hour of each
    account's next visit and multiplies their probability (`chance`) by the relative frequency of that gap at the
    shop. Iteration stops once every run has been flagged or discarded.
    """
    run_checkpointer = IterationCheckpointer()
    visit_checkpointer = IterationCheckpointer()
    edges = []
    initial_runs = run_checkpointer.keep(
        _find_initial_runs(visits, min_accounts, num_partitions)
    )
    candidates = _split_runs(
        initial_runs.selectExpr("*", "xxhash64(shop_id, hour) AS run", "1D AS chance")
    )
    # Runs never gain accounts, so visits for shops and accounts without a run can be pruned.
    visits = prune_by_broadcast_or_bloom(
        visits, materialize(candidates.select("shop_id").distinct()), "shop_id"
    )
    gap_distribution = materialize(_compute_gap_distribution(visits))
    for run_length in count(2):
        runs = _deduplicate_runs(candidates, gap_distribution, min_accounts)
        runs = runs.withColumn(
            "is_suspect", _is_significant() & (run_length >= _MIN_RUN_LENGTH)
        )
        runs, metrics = materialize_with_metrics(
            runs, suspect=F.count_if("is_suspect"), runs=F.count("*")
        )
        scored_members = lookup(
            candidates.drop("chance"),
            runs.select("run", "chance", "b", "is_suspect"),
            "run",
        )
        if metrics["suspect"] or not metrics["runs"]:
            edges.append(
                materialize(
                    scored_members.filter("is_suspect")
                    .selectExpr("user_id AS a", "b")
                    .distinct()
                )
            )
        if metrics["suspect"] == metrics["runs"]:
            return reduce(DataFrame.union, edges)
        pending_members = scored_members.filter("NOT is_suspect").selectExpr(
            *_USER_SHOP_KEY, "next AS slot", "later AS hour", "crowd", "run", "chance"
        )
        # Force sort-merge joins: stored visits compress so well that Spark would broadcast millions of rows per iteration.
        visits = visit_checkpointer.keep(
            visits.dropna().join(
                candidates.select(_USER_SHOP_KEY).distinct().hint("merge"),
                _USER_SHOP_KEY,
                "left_semi",
            )
        )
        members = (
            pending_members.join(visits.hint("merge"), [*_USER_SHOP_KEY, "slot"])
            .drop("slot")
            .repartition(num_partitions, "run")
        )
        candidates = _split_runs(
            run_checkpointer.keep(_extend_runs(members, min_accounts, "run"))
        )


def _find_initial_runs(
    visits: DataFrame, min_accounts: int, num_partitions: int
) -> DataFrame:
    """Find visits where at least `min_accounts` accounts share an `hour` and return in the same `later` hour.

    Each visit expands to four pairs of hours. The expansion happens after the shuffle, and most pairs are
    filtered out within the same task.
    """

    def to_bucket(hour: Column) -> Column:
        return F.floor(hour / _SLOTS_PER_BUCKET)

    slot = F.col("slot")
    group_keys = ["shop_id", "stretch", "hour"]
    bucketed_visits = visits.withColumn(
        "stretch", F.explode(F.sequence(to_bucket(slot - 1), to_bucket(slot)))
    )
    hourly_visits = _explode_overlapping_hours(
        bucketed_visits.repartition(num_partitions, "shop_id", "stretch").withColumn(
            "hour", slot
        ),
        "hour",
    )
    members = _filter_by_group_size(
        hourly_visits.filter(to_bucket(F.col("hour")) == F.col("stretch")),
        min_accounts,
        "crowd",
        *group_keys,
    )
    return _extend_runs(members.dropna(), min_accounts, *group_keys).select(
        *_USER_SHOP_KEY, "next", "hour", "crowd", "later"
    )


def _extend_runs(members: DataFrame, min_accounts: int, *run_keys: str) -> DataFrame:
    """Return a row per member and next-visit hour (`later`) shared by at least `min_accounts` members of its run."""
    next_visits = _explode_overlapping_hours(
        members.withColumn("later", F.col("next")), "later"
    )
    return _filter_by_group_size(
        next_visits, min_accounts, "accounts", *run_keys, "later"
    ).drop("accounts")


def _filter_by_group_size(
    df: DataFrame, min_accounts: int, size_col: str, *group_keys: str
) -> DataFrame:
    return df.withColumn(
        size_col, F.count("*").over(Window.partitionBy(*group_keys))
    ).filter(F.col(size_col) >= min_accounts)


def _split_runs(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"run": F.xxhash64("run", "later"), "gap": F.expr("later - hour")}
    )


def _compute_gap_distribution(visits: DataFrame) -> DataFrame:
    """Compute the `share` of each shop's `visits` where the account next returns in the hour `gap` slots later."""
    gap_counts = (
        visits.groupBy("shop_id", F.expr("next - slot AS next"))
        .count()
        .withColumn("slot", F.lit(0))
    )
    hour_pairs = _explode_overlapping_hours(
        _explode_overlapping_hours(gap_counts.repartition("shop_id"), "slot"), "next"
    )
    gaps = hour_pairs.groupBy("shop_id", F.expr("next - slot AS gap")).agg(
        F.sum("count").alias("count")
    )
    # Each visit is counted four times. Visits with no next visit are counted under a null gap.
    gaps_with_totals = gaps.withColumn(
        "visits", F.sum("count").over(Window.partitionBy("shop_id")) / 4
    )
    return gaps_with_totals.selectExpr(
        "shop_id", "gap", "visits", "count / 2 / visits AS share"
    )


def _deduplicate_runs(
    members: DataFrame, gap_distribution: DataFrame, min_accounts: int
) -> DataFrame:
    """Return runs with at least `min_accounts` accounts, keeping the least likely of those ending in the same visits."""
    runs = members.groupBy("run", "shop_id", "gap", "crowd", "chance").agg(
        F.count("*").alias("accounts"),
        F.min("user_id").alias("b"),
        F.bit_xor(F.xxhash64("user_id", "next")).alias("ending"),
    )
    scored_runs = runs.filter(F.col("accounts") >= min_accounts).join(
        gap_distribution, ["shop_id", "gap"]
    )
    scored_runs = scored_runs.withColumn("chance", F.expr("chance * share"))
    scored_runs = scored_runs.selectExpr("*", "(crowd - accounts) * chance AS strays")
    return top_n_per_group(scored_runs, ["shop_id", "ending"], ["strays", "run"], 1)


def _is_significant() -> Column:
    """Test a run's significance using a Poisson bound on its expected number of chance matches (`strays`)."""
    other_accounts = F.least(F.col("accounts") - 1, F.lit(20)).cast("int")
    expected_runs = (
        F.col("visits") * F.pow("strays", other_accounts) / F.factorial(other_accounts)
    )
    return F.greatest("strays", expected_runs) <= _FALSE_POSITIVE_RATE


def _explode_overlapping_hours(visits: DataFrame, slot_col: str) -> DataFrame:
    """Explode each slot into the two one-hour windows containing it, to catch bursts that cross a slot boundary."""
    return visits.withColumn(
        slot_col, F.explode(F.array(F.col(slot_col) - 1, F.col(slot_col)))
    )


def _places(payment_counts: DataFrame, shops: DataFrame) -> DataFrame:
    """Rank shops by turnover and popularity from per-user payment counts, with and without ring payments."""

    def compute_metrics(counts: DataFrame, suffix: str) -> DataFrame:
        profile = build_spend_profile_from_counts(counts, shops).select(
            "shop_id",
            turnover().cast("double").alias(f"turnover_{suffix}"),
            popularity_index().alias(f"popularity_{suffix}"),
        )
        return profile.unpivot("shop_id", None, "ranking", "value")

    metrics = compute_metrics(payment_counts, "place").union(
        compute_metrics(payment_counts.filter("ring_id IS NULL"), "fair_place")
    )
    ranked = with_row_numbers(metrics, ranking_order("value"), ["ranking"])
    return ranked.groupBy("shop_id").pivot("ranking", _RANK_COLUMNS).min("place")
