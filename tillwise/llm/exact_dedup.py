"""Exact deduplication that avoids partition skew when a single text dominates the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import document_key, sanitise_text
from tillwise.plans.joins import bloom_prune, find_hot_keys, salted_join
from tillwise.plans.stages import materialize, scratch

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to a single space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size` (its row count),
    `kept` and the `digest` of the normalised text.

    A digest that occurs once implies a unique text, so only the remaining texts are shuffled. They are aggregated
    within each task, then in `salts` buckets per digest, then globally. The text itself is part of the grouping key
    in all three steps, so hash collisions never merge different texts.

    Null and empty texts are treated as equal. Duplicate rows with the same id all count towards `group_size` and get
    the same result. A row with a null id is kept only if no duplicate has an id; `keep_id` is then its surrogate key.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", document_key(), sanitise_text().alias("text"))
    with scratch(docs.sparkSession) as keep:
        fingerprints = keep(_add_content_digest(texts, digest).drop("content"))
        hot_keys = materialize(find_hot_keys(fingerprints, "digest"))
        duplicate_digests = materialize(
            fingerprints.groupBy("digest").count().filter("count > 1")
        )
        fingerprints = materialize(
            salted_join(fingerprints, duplicate_digests, "digest", hot_keys, "left")
        )
        candidate_keys = fingerprints.filter("count > 1").select("key")
        candidates = bloom_prune(texts, candidate_keys, "key").join(
            candidate_keys, "key", "left_semi"
        )
        candidates = materialize(_add_content_digest(candidates, digest))

    groups = (
        _aggregate_by_content(candidates, salts)
        .join(duplicate_digests, "digest", "left_semi")
        .withColumnRenamed("content", "kept_content")
    )
    duplicates = salted_join(candidates, groups, "digest", hot_keys).filter(
        "content = kept_content"
    )
    unique_docs = fingerprints.filter("count IS NULL").selectExpr(
        "doc_id", "key", "digest", "key AS keep_id", "1L AS group_size"
    )
    results = unique_docs.unionByName(duplicates.select(unique_docs.columns))
    return results.selectExpr(
        "doc_id", "keep_id", "group_size", "key = keep_id AS kept", "digest"
    )


def _add_content_digest(
    texts: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    normalised = texts.select(
        "doc_id",
        "key",
        F.regexp_replace("text", _IRREGULAR_WHITESPACE, " ").alias("content"),
    )
    return normalised.withColumn("digest", digest(F.col("content")))


def _aggregate_by_content(texts: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct `content`, with its `keep_id` and `group_size`."""
    # Salt by partition id so that the partial aggregate shuffles each distinct text only once per task.
    salted = texts.withColumn("salt", F.spark_partition_id() % salts).groupBy(
        "digest", "salt", "content"
    )
    partial_aggregates = salted.agg(
        F.min("key").alias("key"), F.count("*").alias("rows")
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.min("key").alias("keep_id"), F.sum("rows").alias("group_size")
    )
