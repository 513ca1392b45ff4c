"""Tests that small or empty inputs do not launch one task per shuffle partition."""

import pytest

from tests.llm.support import make_documents
from tests.support import NO_BROADCAST, collect_sorted_rows, stage_tasks
from tillwise.llm import bpe
from tillwise.llm.vocabulary import Vocabulary
from tillwise.plans.graphs import connected_components
from tillwise.plans.stages import scratch

PARTITIONS = 64


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.shuffle.partitions": str(PARTITIONS)})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_connected_components_on_small_graph_uses_fewer_tasks_than_partitions(spark):
    with scratch(spark) as materialize:
        edges = materialize(
            spark.range(1, 6, numPartitions=2).selectExpr("id AS a", "id - 1 AS b")
        )
        with stage_tasks(spark) as task_counts:
            actual = collect_sorted_rows(connected_components(edges))
    assert actual == [(node, 0) for node in range(1, 6)]
    assert sum(task_counts) < PARTITIONS


@pytest.mark.parametrize("rows, further", [(300_000, {}), (10, NO_BROADCAST)])
def test_uses_all_shuffle_partitions_when_large_or_broadcast_disabled(
    spark, settings, rows, further
):
    settings(further)
    with scratch(spark) as materialize:
        hashes = materialize(
            spark.range(rows, numPartitions=4).selectExpr("xxhash64(id) AS hash")
        )
        assert hashes.distinct().rdd.getNumPartitions() == PARTITIONS


def test_short_texts_are_encoded_without_a_shuffle(spark):
    vocabulary = Vocabulary({bytes([value]): value for value in range(256)})
    with scratch(spark) as materialize:
        docs = materialize(make_documents(spark, [(1, "ab"), (2, None)]))
        encoded_df = bpe.encode(docs, vocabulary)
        assert (
            "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_sorted_rows(encoded_df) == [(1, [97, 98]), (2, [])]
