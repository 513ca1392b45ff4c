"""Spark helpers shared by the operators: document keys, text UDFs and training data sampling."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.words import SLICE_BYTES, SLICE_ROWS, iter_slices

_MIN_SURROGATE_KEY = 1 << 62


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return `doc_id` or, if it is null, a surrogate key of at least 2^62 derived from the text's hash.

    This includes documents without an id in every comparison, while giving precedence to those that have one.
    """
    surrogate_key = (
        F.shiftrightunsigned(F.xxhash64(sanitise_text()), 2) + _MIN_SURROGATE_KEY
    )
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_key).alias("key")


def text_version() -> Column:
    """Return a hash that distinguishes different texts with the same `doc_id`."""
    return F.hash(sanitise_text()).alias("version")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies `function` to small slices of each batch of texts."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                function(texts[row_slice])
                for row_slice in iter_slices(texts, slice_bytes)
            ]
        )
        _release_memory()
        return results

    return F.arrow_udf(apply_in_slices, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones, limited by `text` size and row count."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max_rows=max_rows):
            yield batch[row_slice]
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks and would hold it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the test split, about one in every `folds`. False if its id is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample classifier training examples (`doc_id`, `text`, `label`) deterministically, regardless of partitioning.

    Up to `max_examples` documents are sampled by id hash from those whose `label_column` is 0 or 1, excluding any
    with conflicting labels. Texts over `max_bytes` are then dropped, so the two limits bound the size of the sample.
    """
    label = F.col(label_column).cast("int")
    label_ranges = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("top"))
    )
    valid_labels = (
        label_ranges.filter("label = top")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", sanitise_text().alias("text")).filter(
        F.octet_length("text") <= max_bytes
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
