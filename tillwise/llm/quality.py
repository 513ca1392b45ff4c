"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). L1 regularisation
leaves most weights at exactly zero, so the model is small and scoring is a single sparse dot product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import (
    sample_labelled_documents,
    make_text_udf,
    sanitise_text,
)
from tillwise.llm.learning import sigmoid
from tillwise.llm.words import (
    find_words,
    hash_spans,
    counts_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    mix64,
    iter_slices,
)
from tillwise.plans.stages import scratch

# The first feature indices are reserved for the bias and one per power-of-two bucket of text length.
_LENGTH_BUCKETS = 10
_RESERVED_FEATURES = 1 + _LENGTH_BUCKETS
_EXAMPLES_PER_SHARD = 2500


class SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self, rows: SparseRows, labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        z = np.zeros(num_features)
        grad_norm = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for row in np.concatenate(
            [rng.permutation(len(labels)) for _ in range(self.epochs)]
        ):
            row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            prev_z = z[features]
            prev_norm = grad_norm[features]
            weights = self._weights(prev_z, prev_norm)
            gradient = (sigmoid(weights @ values) - labels[row]) * values
            grad_norm[features] = new_norm = np.sqrt(prev_norm**2 + gradient**2)
            z[features] = (
                prev_z + gradient - (new_norm - prev_norm) / self.alpha * weights
            )
        return self._weights(z, grad_norm)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over 2^`bits` hashed features of up to `ngram` words. Only non-zero weights are stored."""

    features: np.ndarray
    weights: np.ndarray
    bits: int
    ngram: int

    def score(self, texts: pa.Array) -> pa.Array:
        dense_weights = np.zeros(1 << self.bits, np.float32)
        dense_weights[self.features] = self.weights
        rows = hashed_ngrams(texts, self.bits, self.ngram)
        return pa.array(
            sigmoid(
                np.bincount(
                    offsets_to_row_indices(rows.offsets),
                    dense_weights[rows.features] * rows.values,
                )
            )
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    max_bytes: int = 1 << 15,
    bits: int = 20,
    ngram: int = 2,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a model on at most `max_examples` labelled documents of at most `max_bytes` each.

    Examples are hash-partitioned by id into shards. Each shard is fitted in one task, and the weights are averaged.
    Null and conflicting labels are ignored. With no examples, every score is 0.5.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        texts = shard["text"].combine_chunks()
        features, values, offsets = zip(
            *(hashed_ngrams(texts[chunk], bits, ngram) for chunk in iter_slices(texts))
        )
        sizes = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        rows = SparseRows(
            np.concatenate(features), np.concatenate(values), counts_to_offsets(sizes)
        )
        weights = learner.fit(rows, shard["label"].to_numpy(), 1 << bits)
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero, "weight": weights[nonzero] * len(shard) / num_examples}
        )

    with scratch(docs.sparkSession) as persist:
        sample = persist(
            sample_labelled_documents(docs, labels, label, max_examples, max_bytes)
        )
        num_examples = sample.count()
        num_shards = max(1, math.ceil(num_examples / _EXAMPLES_PER_SHARD))
        sharded = sample.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
        ).repartition(8 * num_shards, "shard")
        shard_weights = sharded.groupBy("shard").applyInArrow(
            fit_shard, "feature long, weight double"
        )
        mean_weights = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    return QualityModel(
        mean_weights["feature"].to_numpy(),
        mean_weights["weight"].to_numpy(),
        bits,
        ngram,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that the full text has label 1.

    Each row is scored on its text alone, without a shuffle, so ids, duplicate rows and empty input need no special
    handling. Null or empty text is scored on the bias and length features. Other columns are preserved, and an
    existing `score` column is overwritten.
    """
    return docs.withColumn(
        "score", make_text_udf(model.score, "double")(sanitise_text())
    )


def hashed_ngrams(texts: pa.Array, bits: int, ngram: int) -> SparseRows:
    """Extract each text's hashed n-gram features, valued at the square root of their relative term frequency.

    Case is preserved, and runs of punctuation count as words. Each word also adds a word shape feature: its length,
    whether it begins and ends with a capital, and whether it repeats the previous word. Shape features generalise to
    out-of-vocabulary words.
    """
    spans = find_words(texts, split_punctuation=True)
    words = hash_spans(spans)
    text_ids = offsets_to_row_indices(spans.offsets)
    starts_upper, ends_upper = (
        spans.data[pos] - np.uint8(65) < 26 for pos in (spans.starts, spans.ends - 1)
    )
    shapes = (
        np.minimum(spans.ends - spans.starts, 16) * 4 + starts_upper * 2 + ends_upper
    )
    shapes[1:][(words[1:] == words[:-1]) & (text_ids[1:] == text_ids[:-1])] = 0

    def pack_keys(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        return row_ids << bits | np.maximum(
            (hashes >> np.uint64(64 - bits)).astype(np.int64), _RESERVED_FEATURES
        )

    bias_keys = np.arange(len(texts)) << bits
    word_counts = np.diff(spans.offsets)
    length_bucket = np.minimum(
        np.log2(1 + word_counts).astype(int), _LENGTH_BUCKETS - 1
    )
    feature_keys = [
        bias_keys,
        bias_keys + 1 + length_bucket,
        pack_keys(mix64(shapes.astype(np.uint64)), text_ids),
    ]
    ngram_hashes = words
    for shift in range(ngram):
        is_same_text = text_ids[shift:] == text_ids[: len(ngram_hashes)]
        feature_keys.append(
            pack_keys(ngram_hashes[is_same_text], text_ids[shift:][is_same_text])
        )
        ngram_hashes = mix64(mix64(ngram_hashes[:-1]) ^ words[shift + 1 :])
    sorted_keys = np.sort(np.concatenate(feature_keys))
    run_starts = find_run_starts(sorted_keys)
    row_ids = sorted_keys[run_starts] >> bits
    features = sorted_keys[run_starts] & (1 << bits) - 1
    term_frequencies = (
        np.diff(run_starts, append=len(sorted_keys))
        / np.maximum(word_counts, 1)[row_ids]
    )
    values = np.where(
        features < _RESERVED_FEATURES, 0.3, np.sqrt(term_frequencies)
    ).astype(np.float32)
    return SparseRows(
        features.astype(np.int32),
        values,
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
    )
