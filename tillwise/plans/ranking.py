"""Rankings and running totals that never sort a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.plans.joins import get_shuffle_partitions
from tillwise.plans.stages import materialize

Order = Sequence[Column | str]


def ranking_order(measure: str, tiebreaker: str = "shop_id") -> list[Column]:
    """Return the sort order for all rankings: `measure` descending with nulls last, then `tiebreaker` ascending."""
    return [F.desc_nulls_last(measure), F.asc(tiebreaker)]


def top_n(rows: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`. Only each partition's local top `n` rows are merged."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their rank in `place`.

    Spark limits every group to `n` rows per task before the shuffle, so very large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    rows: DataFrame, order_by: Order, group_cols: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """Add each amount's running total in `order_by` order as `<name>`, and its group total as `<name>_total`.

    The rows are range-partitioned, and each partition is summed independently and offset by the total of the
    preceding partitions. `order_by` must have no ties, and group columns and amounts must not be null.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the partition ids before using them twice.
    partitioned = materialize(partitioned.withColumn("_all", F.lit(True)))
    group_cols = list(group_cols) or ["_all"]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        *group_cols,
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    running_totals = {
        name: F.col(name) + F.sum(amount).over(local_window)
        for name, amount in amounts.items()
    }
    # Give each range its own task; hash partitioning would put several in the same one.
    partitioned, offsets = (
        df.repartitionById(get_shuffle_partitions(rows), "_range")
        for df in (partitioned, offsets)
    )
    return (
        partitioned.join(offsets, [*group_cols, "_range"])
        .withColumns(running_totals)
        .drop("_range", "_all")
    )


def with_row_numbers(
    rows: DataFrame,
    order_by: Order,
    group_cols: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add 1-based row numbers, either globally or within each group."""
    return with_running_totals(rows, order_by, group_cols, **{name: F.lit(1)}).drop(
        f"{name}_total"
    )
