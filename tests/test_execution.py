"""Test query plans (predicate pushdown, top-N limits, broadcasts) and checkpointing to the shared directory."""

import re
import uuid
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import NO_BROADCAST, make_event, collect_sorted_rows, shop
from tillwise.jobs import audience, popularity, quality
from tillwise.plans.stages import IterationCheckpointer
from tillwise.sources.stores import FolderStore


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


class CountingStore(FolderStore):
    """A FolderStore that counts the rows read from each event table."""

    def __init__(self, spark, path):
        super().__init__(spark, path)
        self.rows_read = {
            table: spark.sparkContext.accumulator(0)
            for table in ("user_pay", "user_view")
        }

    def read(self, name, schema=None):
        df = super().read(name, schema)
        counter = self.rows_read.get(name)
        if counter is None:
            return df
        return df.filter(
            F.udf(lambda _: counter.add(1) is None, "boolean")("load_date")
        )


def test_shop_and_date_filters_are_pushed_down(spark, sample, plan_of):
    assert "EqualTo(shop_id,42)" in plan_of(
        audience.one_shop_views(spark, sample, shop_id=42)
    )
    date_filters = "GreaterThanOrEqual(time_stamp,2016-10-01T00:00), LessThan(time_stamp,2016-11-01T00:00)"
    assert date_filters in plan_of(audience.view_volume_retention(spark, sample))


def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(popularity.shop_top_spenders(spark, sample)),
    )


def test_shop_table_above_threshold_is_not_broadcast(spark, sample, settings, plan_of):
    settings(NO_BROADCAST)
    assert "Broadcast" not in plan_of(popularity.shop_popularity_all(spark, sample))


def test_checkpointer_keeps_only_latest_iteration_in_checkpoint_dir(spark):
    def get_input_files(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    checkpointer = IterationCheckpointer()
    first_df = checkpointer.keep(spark.range(3))
    second_df = checkpointer.keep(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]
    assert not any(file.exists() for file in get_input_files(first_df))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in get_input_files(second_df)
    )
