"""Tiling for in-task pairwise comparison within groups of any size, without materialising the pairs as rows."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import find_run_starts
from tillwise.plans.joins import lookup
from tillwise.plans.stages import materialize


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact ratio, avoiding rounding errors for pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def assign_tiles(
    members: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Replicate `members` so that each `is_probe` row is paired with each member of its group in exactly one `tile`.

    A group's tiles form a grid. Probes are partitioned across the rows and all members across the columns, with a
    total `weight` of about `capacity` in each. In the result, `is_probe` and `is_target` give a member's roles in that
    tile. Groups without probes are dropped. Members are hash-partitioned on `id_cols`, so the assignment is
    deterministic across task retries.
    """

    def count_blocks(weights: Column) -> Column:
        return F.least(F.count(weights), F.ceil(F.sum(weights) / capacity)).cast("int")

    height = count_blocks(F.when(F.col("is_probe"), weight)).alias("height")
    width = count_blocks(weight).alias("width")
    grids = materialize(
        members.groupBy(group_col).agg(height, width).filter("height > 0")
    )
    assigned = lookup(members, grids, group_col).withColumns(
        {
            name: F.pmod(F.hash(*id_cols), size)
            for name, size in (("own_row", "height"), ("own_column", "width"))
        }
    )
    target_tiles = "transform(sequence(0, height - 1), y -> struct(y, own_column AS x))"
    probe_tiles = "transform(IF(is_probe, sequence(0, width - 1), array()), x -> struct(own_row AS y, x))"
    return assigned.selectExpr(
        "*", f"inline(array_union({target_tiles}, {probe_tiles})) AS (y, x)"
    ).select(
        *(name for name in members.columns if name != "is_probe"),
        F.xxhash64(group_col, "y", "x").alias("tile"),
        F.expr("is_probe AND y = own_row AS is_probe"),
        F.expr("x = own_column AS is_target"),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, longest: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that each run of equal `key_col` values stays together, unless over `longest` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        split_index = int(find_run_starts(batch[key_col].to_numpy())[-1])
        if longest is not None:
            # Keep both parts of a split run longer than `longest`, so consumers can detect that it is oversized.
            split_index = (
                len(batch) - longest - 1
                if len(batch) - split_index > 2 * longest + 1
                else split_index
            )
        if split_index:
            yield batch[:split_index]
        pending = [batch[split_index:]]
    yield from pending


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least `min_bytes`."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
