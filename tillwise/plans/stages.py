"""Helpers for materializing intermediate results and running independent steps concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwise.folders import OwnedPath, get_checkpoint_folder
from tillwise.plans.joins import fits_single_partition

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared workspace and read them back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics for downstream
    joins. The files are kept until the application exits.
    """
    return IterationCheckpointer().keep(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute the aggregates in `metrics` in the same pass."""
    return IterationCheckpointer().keep_measured(rows, **metrics)


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a materialized table to one partition if `fits_single_partition` holds; otherwise return it as is.

    Spark groups and joins single partitions without a shuffle, whose task and file overhead is the same regardless
    of row count.
    """
    return table.coalesce(1) if fits_single_partition(table) else table


class IterationCheckpointer:
    """Materializes the result of each loop iteration and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._files: OwnedPath | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        checkpoint = get_checkpoint_folder(rows.sparkSession).fresh("stage")
        rows.write.parquet(checkpoint.path)
        checkpoint.remove_at_exit()
        self.discard()
        self._files = checkpoint
        return rows.sparkSession.read.schema(rows.schema).parquet(checkpoint.path)

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        materialized = self.keep(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return materialized, observation.get

    def discard(self) -> None:
        if self._files is not None:
            self._files.remove()
            self._files = None


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function for temporary results, whose files are deleted when the block exits.

    Within the block, a step's shuffle files are released as soon as its output is written. Results are read
    back through `coalesce_if_small`.
    """
    checkpointers: list[IterationCheckpointer] = []

    def materialize_temp(rows: DataFrame) -> DataFrame:
        checkpointers.append(checkpointer := IterationCheckpointer())
        return coalesce_if_small(checkpointer.keep(rows))

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield materialize_temp
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        for checkpointer in checkpointers:
            checkpointer.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the writes inside the `with` block. Lost cache blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `func` concurrently on a few items, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
