"""Shared query plan helpers match their naive equivalents and distribute hot keys across tasks."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import NO_BROADCAST, exact_page_rank, collect_sorted_rows
from tillwise.plans import graphs
from tillwise.plans.joins import (
    fits_broadcast,
    lookup,
    lookup_counts,
    lookup_preaggregated,
    prune_if_broadcastable,
)
from tillwise.plans.ranking import ranking_order, with_running_totals
from tillwise.plans.timeline import repeat_rows, with_previous_event

NO_BROADCAST_OR_COALESCE = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def largest_task_share(df) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(np.bincount(partition_ids)) / len(partition_ids)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    return spark.range(8000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 301 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(
    spark, settings, skewed, how
):
    settings(NO_BROADCAST_OR_COALESCE)
    lookup_df = spark.range(300).selectExpr("id % 200 AS key", "id AS value")
    result = lookup(skewed, lookup_df, "key", how)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert largest_task_share(result) < 0.3


def test_lookup_counts_salts_by_key_frequency(spark, settings, skewed):
    settings(NO_BROADCAST_OR_COALESCE)
    counts = skewed.groupBy("key").count().filter("count > 6")
    result = lookup_counts(skewed, counts, "key")
    assert collect_sorted_rows(result) == collect_sorted_rows(
        skewed.join(counts, "key")
    )
    assert largest_task_share(result) < 0.3


@pytest.mark.parametrize("changed, joined_rows", [({}, 8000), (NO_BROADCAST, 302)])
def test_lookup_preaggregates_only_before_shuffle_join(
    spark, settings, skewed, changed, joined_rows
):
    settings(changed)
    lookup_df = spark.range(200).selectExpr("id AS key", "id % 3 AS kind")
    result = lookup_preaggregated(skewed, lookup_df, "key", ["id"], "left")
    expected = skewed.join(lookup_df, "key", "left")
    assert collect_sorted_rows(result.groupBy("kind").sum("id")) == collect_sorted_rows(
        expected.groupBy("kind").sum("id")
    )
    assert result.count() == joined_rows


def test_prunes_only_when_table_fits_broadcast_threshold(spark, settings, skewed):
    lookup_df = spark.range(1, 1000).toDF("key")
    assert (
        fits_broadcast(lookup_df)
        and prune_if_broadcastable(skewed, lookup_df, "key").count() < 2000
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert (
        not fits_broadcast(lookup_df)
        and prune_if_broadcastable(skewed, lookup_df, "key") is skewed
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_range_partitioned_running_totals_match_single_window(
    spark, settings, skewed, groups
):
    settings(NO_BROADCAST_OR_COALESCE)
    df = skewed.withColumn("team", F.expr("IF(id % 10 = 0, 'few', 'many')"))
    order = ranking_order("key", "id")
    result = with_running_totals(df, order, groups, place=F.lit(1), amount=F.col("id"))
    window = Window.partitionBy(*groups)
    expected = df.select(
        "id",
        F.count("*").over(window.orderBy(order)),
        F.sum("id").over(window.orderBy(order)),
        F.sum("id").over(window),
    )
    assert collect_sorted_rows(
        result, "id", "place", "amount", "amount_total"
    ) == collect_sorted_rows(expected)
    assert largest_task_share(result) < 0.5


def test_finds_previous_event_across_time_buckets(spark, settings):
    settings(NO_BROADCAST_OR_COALESCE)
    events = spark.range(4000).selectExpr(
        "id",
        "0 AS key",
        "TIMESTAMP_NTZ '1969-12-31 00:00:00' + make_dt_interval(0, 0, 0, pmod(hash(id), 16000) * 15) AS time_stamp",
    )
    result = with_previous_event(events, ["key"], ["id"], timedelta(minutes=1))
    previous_event = F.lag(F.struct("time_stamp", "id")).over(
        Window.partitionBy("key").orderBy("time_stamp", "id")
    )
    expected = events.withColumn("before", previous_event).selectExpr(
        "id", "IF(time_stamp - before.time_stamp <= INTERVAL 1 MINUTE, before.id, NULL)"
    )
    assert collect_sorted_rows(result, "id", "previous.id") == collect_sorted_rows(
        expected
    )
    assert largest_task_share(result) < 0.3


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = spark.sql("SELECT explode(array(0, 1, 100, 101, 9999)) AS times")
    result = repeat_rows(counts, F.col("times"), "nth", chunk=100)
    assert collect_sorted_rows(result) == [
        (count, i + 1) for count in (1, 100, 101, 9999) for i in range(count)
    ]
    assert largest_task_share(result) < 0.3


def test_connected_components_with_long_chains_and_hub(spark):
    shuffled_nodes = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(1000, 1200)),
        *((2500, node) for node in range(2000, 2400)),
        (7, 7),
        (9000, 9000),
    ]
    node_ranges = ((-100, 200), (1000, 1201), (2000, 2400))
    expected = [
        (node, root) for root, end in node_ranges for node in range(root + 1, end)
    ] + [(2500, 2000)]
    assert (
        collect_sorted_rows(
            graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_bipartite_core_iteratively_prunes_long_chain(spark):
    core_edges = [(user_id, shop_id) for user_id in (100, 101) for shop_id in (0, -1)]
    chain_edges = [
        (user_id, shop_id)
        for user_id in range(25)
        for shop_id in (user_id, user_id + 1)
    ]
    edges = spark.createDataFrame(
        core_edges + chain_edges, "user_id long, shop_id long"
    )
    assert collect_sorted_rows(
        graphs.bipartite_core(edges, {"user_id": 2, "shop_id": 2}), "user_id", "shop_id"
    ) == sorted(core_edges)


@pytest.mark.parametrize("changed, damping", [({}, 0.85), (NO_BROADCAST, 0.3)])
def test_page_rank_with_hub_rank_sink_and_dangling_nodes(
    spark, settings, changed, damping
):
    settings(changed)
    edges = [
        *((node, 0, node) for node in range(1, 30)),
        *((0, node, 1) for node in range(20, 41)),
        (40, 41, 1),
        (41, 40, 5),
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    ranks = graphs.page_rank(spark.range(50).toDF("node"), edges_df, damping, 0.001)
    assert dict(collect_sorted_rows(ranks)) == pytest.approx(
        exact_page_rank(list(range(50)), edges, damping), rel=0.001
    )


def test_repeated_join_does_not_broadcast_scores_to_large_edge_table(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    edges = spark.range(100_000).selectExpr("id % 500 AS node", "id AS target")
    result = graphs._RepeatedJoin(edges, "node")(edges.groupBy("node").count()).agg(
        F.sum("count")
    )
    assert collect_sorted_rows(result) == [(100_000 * 200,)]
    result.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    (join_line,) = [
        line for line in final_plan.splitlines() if "Join" in line and "Inner" in line
    ]
    assert "Broadcast" not in join_line
