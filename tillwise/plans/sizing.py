"""Derive the task count from the input size, so that more data means more tasks rather than larger ones.

With nearly as many groups as rows, partial aggregation does not reduce the shuffle but still holds a whole file split
in a hash table. It is better to repartition such data into `estimate_task_count` partitions before aggregating.
"""

import math

from pyspark.sql import DataFrame

from tillwise.plans.joins import get_shuffle_partitions

# Compressed events expand about 20x in a task's hash tables and sort buffers.
_BYTES_PER_TASK = 8 << 20
# Spark's estimate for a source of unknown size exceeds this value.
_UNKNOWN_BYTES = 1 << 60


def estimate_task_count(*tables: DataFrame) -> int:
    """Return a task count that gives each task a few megabytes of the sources of `tables`; at least one per core."""
    sources = [
        table._jdf.queryExecution().optimizedPlan().collectLeaves() for table in tables
    ]
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in sources
        for i in range(leaves.size())
    )
    if total_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(tables[0])
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _BYTES_PER_TASK),
    )
