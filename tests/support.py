"""Test helpers for building small source tables and comparing results."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.jobs import get_reference_sql
from tillwise.sources import schemas

SCHEMAS = {
    "shop_info": schemas.SHOPS,
    "shop_changes": schemas.SHOP_CHANGES,
    "user_pay": schemas.LOADED_EVENTS,
    "user_view": schemas.LOADED_EVENTS,
    "event_lines": schemas.EVENT_LINES,
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def shop(
    shop_id,
    per_pay=10,
    score=3,
    city_code="010",
    category=1,
    city_name="城",
    category_name="茶",
) -> tuple:
    return shop_id, city_code, city_name, per_pay, score, category, category_name


def make_event(user_id, shop_id, event_time, loaded: str | None = None) -> tuple:
    """Build an event row. The load date defaults to the event date."""
    event_time = parse_timestamp(event_time)
    load_date = (
        date.fromisoformat(loaded)
        if loaded
        else (event_time or datetime(2016, 10, 1)).date()
    )
    return user_id, shop_id, event_time, load_date


def make_shop_change(
    change_id, shop_id, change_time, per_pay=10, deleted=False
) -> tuple:
    attributes = (None,) * 6 if deleted else shop(shop_id, per_pay)[1:]
    return change_id, shop_id, parse_timestamp(change_time), deleted, *attributes


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **rows: list[tuple]) -> Path:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.pop(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    assert not rows
    return data_dir


def read_rows(data_dir: Path, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    ]


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir / table_name}.parquet'"
        )
    return connection


def query_duckdb(data_dir: Path, query: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir` and return rows in the same order as `collect_sorted_rows`."""
    return sort_rows(connect(data_dir).execute(query).fetchall())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    result_df: DataFrame, job_name: str, data_dir: Path
) -> None:
    expected = connect(data_dir).execute(get_reference_sql(job_name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def exact_page_rank(
    nodes: list[int], edges: list[tuple], damping: float
) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    node_count = len(nodes)
    weights = np.zeros((node_count, node_count))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(node_count) - damping * transition_matrix.T,
                np.full(node_count, (1 - damping) / node_count),
            ),
        )
    )


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write row count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield row_counts
    finally:
        sc._jsc.clearJobGroup()
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        row_counts.append(
            scala_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )


@contextmanager
def stage_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield task_counts
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts.extend(
        stage_info.numTasks
        for stage_info in map(tracker.getStageInfo, stage_ids)
        if stage_info
    )
