"""Joins between a large DataFrame and a lookup table that grows with the data, such as the shop list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import sum_columns

Keys = str | Sequence[str]

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8

# Maximum number of 64-bit words in a Bloom filter, enough for about ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4

# Up to this size, one task processes a table faster than a shuffle can launch its tasks.
_SINGLE_PARTITION_MAX_BYTES = 1 << 20


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(table) <= _broadcast_threshold(table)


def fits_single_partition(table: DataFrame) -> bool:
    """Return whether the table is too small to be worth a shuffle. Always false if auto-broadcast is disabled."""
    return (
        _broadcast_threshold(table) >= 0
        and _estimated_bytes(table) <= _SINGLE_PARTITION_MAX_BYTES
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def prune_if_broadcastable(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "left_semi"
) -> DataFrame:
    """Filter out rows that a later join with `table` would drop, before they are shuffled.

    This only helps if it needs no shuffle itself, so `rows` is returned as is when `table` is too large to broadcast.
    """
    keys = table.select(_as_key_list(on))
    return rows.join(keys, _as_key_list(on), how) if fits_broadcast(keys) else rows


def prune_by_broadcast_or_bloom(
    rows: DataFrame, table: DataFrame, on: Keys
) -> DataFrame:
    """Like `prune_if_broadcastable`, for selective joins. Falls back to a Bloom filter if `table` is large."""
    return (
        prune_if_broadcastable(rows, table, on)
        if fits_broadcast(table.select(_as_key_list(on)))
        else bloom_prune(rows, table, on)
    )


def bloom_prune(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Keep the rows whose key is in `table`, plus some false positives, without shuffling them.

    Only a Bloom filter of bounded size is broadcast. Its false positive rate grows with the number of keys in `table`.
    """
    keys = _as_key_list(on)
    word_index, mask = _bloom_word_and_mask(
        [table[key].cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask([F.col(key) for key in keys])
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_word_and_mask(keys: list[Column]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = F.xxhash64(*keys)
    mask = F.lit(0).cast("long")
    for index in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return (
        F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(_BLOOM_FILTER_WORDS)),
        mask,
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` with `table` (inner, left, semi or anti), avoiding skew from hot keys.

    Spark broadcasts a table within the broadcast threshold; a larger one uses a salted join. Pass `traffic` to
    detect hot keys from a DataFrame that is cheaper to scan than `rows` is to compute. Identical rows get the
    same salt, so deduplicate or aggregate them first.
    """
    if fits_broadcast(table):
        return rows.join(table, _as_key_list(on), how)
    return salted_join(
        rows, table, on, find_hot_keys(rows if traffic is None else traffic, on), how
    )


def lookup_preaggregated(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    sum_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` whose `sum_cols` are summed downstream and whose other columns have low cardinality per key.

    If the join needs a shuffle, the rows are pre-aggregated by all other columns, which eliminates hot keys.
    """
    if not fits_broadcast(table):
        rows = rows.groupBy(
            [name for name in rows.columns if name not in sum_cols]
        ).agg(*sum_columns(*sum_cols))
    return rows.join(table, _as_key_list(on), how)


def lookup_counts(rows: DataFrame, counts: DataFrame, on: Keys) -> DataFrame:
    """Like `lookup`, for a table with a row `count` per key, which identifies hot keys without another pass."""
    if fits_broadcast(counts):
        return rows.join(counts, _as_key_list(on))
    return salted_join(
        rows, counts, on, _hot_keys_from_counts(counts, on, F.col("count"))
    )


def find_hot_keys(rows: DataFrame, on: Keys) -> DataFrame:
    """Return the keys that need more than one salt, with `_salts` proportional to each key's share of the rows.

    The shares sum to at most 1, so there are fewer hot keys than salts regardless of data size.
    """
    return _hot_keys_from_counts(
        rows.groupBy(_as_key_list(on)).agg(F.count("*").alias("_rows")),
        on,
        F.col("_rows"),
    )


def _hot_keys_from_counts(counts: DataFrame, on: Keys, count_col: Column) -> DataFrame:
    total_salts = get_shuffle_partitions(counts) * _SALTS_PER_PARTITION
    num_salts = F.ceil(count_col / counts.agg(F.sum(count_col)).scalar() * total_salts)
    return (
        counts.select(*_as_key_list(on), num_salts.alias("_salts"))
        .filter("_salts > 1")
        .limit(total_salts)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    hot_keys: DataFrame,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join by salting the `rows` that match `hot_keys` and replicating their `table` rows once per salt.

    Without a join `hint` for the table, Spark may still broadcast it if it turns out to be small.
    """
    keys = _as_key_list(on)
    hot_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Null join keys never match, so those rows can be spread across all partitions.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    num_buckets = F.when(
        has_null_key, get_shuffle_partitions(rows) * _SALTS_PER_PARTITION
    ).otherwise(num_salts)
    # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), num_buckets)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicated = replicated.hint(hint) if hint else replicated
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
