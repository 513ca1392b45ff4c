"""Jobs that run each operator with production settings on the full tables in a corpus directory.

The directory contains `documents`, `labels`, `benchmark` and `pages`, each stored as `<name>.parquet`.
"""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.documents import is_held_out, read_table
from tillwise.llm.exact_dedup import find_exact_duplicates
from tillwise.llm.extraction import extract_main_text
from tillwise.llm.line_dedup import dedupe_lines
from tillwise.llm.near_dedup import find_near_duplicates
from tillwise.llm.quality import fit_quality, score_quality
from tillwise.llm.secrets import SHAPES, scan_secrets
from tillwise.llm.toxicity import fit_toxicity, score_toxicity
from tillwise.llm.vocabulary import Vocabulary

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of `exact_dedup`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
  sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's toxicity `score`, excluding the labels of `held_out` documents from training."""
    return _fit_and_classify(
        spark, source, fit_toxicity, score_toxicity, TOXICITY_THRESHOLD
    )


def quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality `score`, excluding the labels of `held_out` documents from training."""
    return _fit_and_classify(
        spark, source, fit_quality, score_quality, QUALITY_THRESHOLD
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(
        read_table(spark, source, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and report which lines were removed."""
    return dedupe_lines(read_table(spark, source, "documents").select("doc_id", "text"))


def minhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"), shingle_words=4)


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the matched item and match length."""
    flagged_docs = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return flagged_docs.select(
        "doc_id", "contaminated", "leak.item_id", "leak.tokens", "leak.verbatim"
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for those matching known patterns."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in SHAPES]
    return scan_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document; return the token count and digests of the token ids and decoded bytes."""
    vocabulary = load_standard_vocabulary(tokenizers)

    # Compute all three values in one UDF, since Spark would repeat the encoding for each UDF that reads the ids.
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarise_round_trip(token_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_digests(*batch)
                for batch in bpe.decode_in_batches(token_ids, vocabulary)
            ]
        )

    encoded = bpe.encode(read_table(spark, source, "documents"), vocabulary)
    return encoded.select(
        "doc_id", summarise_round_trip("ids").alias("figures")
    ).select("doc_id", "figures.*")


def load_standard_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from the `tokenizers` directory, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.read(
        Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def _fit_and_classify(
    spark: SparkSession, source: str, fit: Callable, score: Callable, threshold: float
) -> DataFrame:
    docs = read_table(spark, source, "documents")
    model = fit(docs, read_table(spark, source, "labels").filter(~is_held_out()))
    predicted = (F.col("score") >= threshold).cast("int")
    return score(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _compute_digests(
    token_ids: pa.ListArray, decoded: pa.BinaryArray
) -> pa.StructArray:
    """Return each row's token count and SHA-256 digests of its ids (as little-endian uint32) and decoded bytes."""
    summaries = [
        {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(ids.astype("<u4")).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded_bytes).hexdigest(),
        }
        for ids, decoded_bytes in zip(
            token_ids.to_numpy(zero_copy_only=False), decoded.to_pylist()
        )
    ]
    return pa.array(summaries)
