"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite clears a folder before writing, so a failure in between loses the table, and a
job cannot overwrite the files it is reading. Here every write goes to a new subfolder, and a small
manifest in `_commits` then lists the subfolders that make up the table. Nothing is modified in place.
"""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.folders import Folder, OwnedVersions

log = logging.getLogger(__name__)

# The single partition of an unpartitioned table.
_DEFAULT_PARTITION = "whole"
# A partition is compacted once appends have split it into this many subfolders.
MAX_SUBFOLDERS = 200
# A lookup that touches more partitions than this scans them in full, since a longer filter is not worth the cost.
_MAX_RANGES = 16


class TransactionId(NamedTuple):
    """Idempotency key for a write: the writer's id (`sender`) and its sequence number (`number`)."""

    sender: str
    number: int = 0


class Fold(NamedTuple):
    """A merge rule: group by `keys`, apply the SQL aggregates in `measures`, and filter by the `alive` predicate."""

    keys: Sequence[str]
    measures: Sequence[str]
    alive: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.keys)
            .agg(*map(F.expr, self.measures))
            .filter(self.alive)
            .select(rows.columns)
        )

    @classmethod
    def by(
        cls, agg_func: str, keys: Sequence[str], *columns: str, alive: str = "true"
    ) -> "Fold":
        return cls(
            keys, [f"{agg_func}({column}) AS {column}" for column in columns], alive
        )


@dataclass(frozen=True)
class _Commit:
    """One table version: each partition's subfolders, each writer's latest transaction, and the `new` subfolders."""

    version: int = 0
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    new: list[str] = field(default_factory=list)
    fold: Sequence | None = None

    @property
    def note(self) -> str:
        return f"{self.version:012d}.json"

    def holds(self, delivery: TransactionId | None) -> bool:
        return (
            delivery is not None
            and self.applied.get(delivery.sender, -1) >= delivery.number
        )

    def subfolders(self, partitions: Collection[str] | None = None) -> list[str]:
        selected = (
            label
            for label in sorted(self.partitions)
            if partitions is None or label in partitions
        )
        return [subfolder for label in selected for subfolder in self.partitions[label]]


class VersionedTable:
    """A table that supports one writer at a time and any number of concurrent readers.

    `partition` must give each row a non-null label of letters, digits and dashes, and `sorted_by` is the sort
    column within each file. Lookups then read only the partitions and value ranges they need. Writes are
    idempotent when given a `delivery` transaction id: one that is already committed is skipped.

    A run deletes its own files once two newer versions exist. Use `unused_paths` to find those of earlier runs.
    """

    def __init__(
        self,
        folder: Folder,
        partition: Column | None = None,
        sorted_by: str | None = None,
    ):
        self._folder = folder
        self._commits = folder / "_commits"
        self._partition = partition
        self._sorted_by = sorted_by
        self._written = OwnedVersions(folder)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().version

    def exists(self) -> bool:
        return bool(self._commits.names())

    def last_applied(self, writer_id: str) -> int | None:
        """Return the sequence number of the writer's latest committed transaction, if any."""
        return self._latest().applied.get(writer_id)

    def paths(self) -> list[str]:
        """Return the Parquet folders of the current version, for external tools to read."""
        return [
            (self._folder / subfolder).path for subfolder in self._latest().subfolders()
        ]

    def unused_paths(self) -> list[str]:
        """Return the folders of older versions and interrupted writes, safe to delete once no longer in use."""
        referenced = {
            subfolder.split("/")[0] for subfolder in self._latest().subfolders()
        }
        return [
            (self._folder / name).path
            for name in self._folder.names()
            if name not in referenced
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read some or all partitions of the current version. Given a `schema`, a missing table reads as empty."""
        commit = self._latest()
        df = self._scan(commit, commit.subfolders(partitions), schema)
        needs_merge = commit.fold is not None and any(
            len(paths) > 1 for paths in commit.partitions.values()
        )
        return Fold(*commit.fold)(df) if needs_merge else df

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest commit, which may include older rows that it rewrote."""
        commit = self._latest()
        return self._scan(commit, commit.new)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows between the min and max `sorted_by` values of `rows` in each partition.

        The result may include extra rows. A missing table reads as empty, with the schema of `rows`.
        """
        partitions = list(self._latest().partitions)
        sort_col = F.col(self._sorted_by)
        if not partitions:
            return self.read([], rows.schema)
        bounds = rows.groupBy(self._partition.cast("string").alias("label"))
        bounds = bounds.agg(
            *(fn(sort_col).cast("string") for fn in (F.min, F.max))
        ).filter(F.col("label").isin(partitions))
        predicates = {
            label: sort_col.between(lower, upper)
            for label, lower, upper in bounds.collect()
        }
        pruned_df = self.read(predicates)
        return (
            pruned_df.filter(reduce(or_, predicates.values()))
            if 0 < len(predicates) <= _MAX_RANGES
            else pruned_df
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        delivery: TransactionId | None = None,
        merge_rule: Fold | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows`."""
        previous = self._latest()
        if previous.holds(delivery):
            return
        replaced = previous.partitions if partitions is None else partitions
        retained = {
            label: subfolders
            for label, subfolders in previous.partitions.items()
            if label not in replaced
        }
        if (
            retained
            and StructType.fromJson(previous.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the new rows do not have the columns of {self._folder.path}"
            )
        written = self._write(rows)
        updated = {
            label: [*retained.get(label, []), subfolder]
            for label, subfolder in written.items()
        }
        applied = (
            previous.applied
            if delivery is None
            else previous.applied | {delivery.sender: delivery.number}
        )
        commit = _Commit(
            previous.version + 1,
            rows.schema.jsonValue(),
            retained | updated,
            applied,
            list(written.values()),
            merge_rule,
        )
        self._written.add(
            self._commits.write_note(commit.note, json.dumps(asdict(commit)))
        )
        log.info("%s is at version %d", self._folder.path, commit.version)
        self._remove_unused(previous, commit)

    def append(self, rows: DataFrame, delivery: TransactionId | None = None) -> None:
        """Append `rows` to the table, compacting any fragmented partitions."""
        to_compact = self._crowded()
        self.replace(
            rows.unionByName(self.read(to_compact)) if to_compact else rows,
            to_compact,
            delivery,
        )

    def merge(
        self, rows: DataFrame, merge_rule: Fold, delivery: TransactionId | None = None
    ) -> None:
        """Upsert `rows`, which must be unique per key, combining them with stored rows using `merge_rule`.

        This is merge-on-read: only `rows` are written, and the rule is applied on read and during compaction.
        """
        to_compact = self._crowded()
        self.replace(
            merge_rule(rows.unionByName(self.read(to_compact))) if to_compact else rows,
            to_compact,
            delivery,
            merge_rule,
        )

    def forget_history(self) -> None:
        """Delete this run's files for all but the current version, even if they are still being read."""
        self._remove_unused(self._latest())

    def _crowded(self) -> list[str]:
        return [
            label
            for label, paths in self._latest().partitions.items()
            if len(paths) >= MAX_SUBFOLDERS
        ]

    def _latest(self) -> _Commit:
        manifests = self._commits.names()
        return (
            _Commit(**json.loads(self._commits.read_note(manifests[-1])))
            if manifests
            else _Commit()
        )

    def _scan(
        self,
        commit: _Commit,
        subfolders: list[str],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        if commit.schema is not None:
            schema = StructType.fromJson(commit.schema)
        elif schema is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        spark = self._folder.spark
        paths = [(self._folder / subfolder).path for subfolder in subfolders]
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else spark.createDataFrame([], schema).limit(0)
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write to a new subfolder and return each partition's path relative to the table's folder."""
        output = self._written.add(self._folder.fresh("rows"))
        if self._partition is None:
            rows.write.parquet(output.path)
            return {_DEFAULT_PARTITION: output.name}
        # Rebalancing writes one file per small partition while still splitting large ones across tasks.
        rebalanced_df = rows.withColumn("partition", self._partition).hint(
            "rebalance", "partition"
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            "partition", *filter(None, [self._sorted_by])
        )
        sorted_df.write.partitionBy("partition").parquet(output.path)
        return {
            dir_name.removeprefix("partition="): f"{output.name}/{dir_name}"
            for dir_name in output.names()
        }

    def _remove_unused(self, *retained_commits: _Commit) -> None:
        folders = {
            subfolder.split("/")[0]
            for commit in retained_commits
            for subfolder in commit.subfolders()
        }
        self._written.keep_only(folders | {commit.note for commit in retained_commits})
