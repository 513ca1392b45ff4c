"""A toxicity classifier based on compression distance: a text window is flagged if it compresses better with a
zstandard dictionary trained on toxic text than with one trained on ordinary (non-toxic) text.

Most of a toxic document is ordinary, and an insult saves only a few bytes, which would be lost in the noise of a long
window. Windows are therefore short and of two types, each with two dictionaries. For single words, the toxic
dictionary is trained on words from toxic documents selected by a log-odds test. Because a dictionary matches
substrings, it also detects unseen word forms. For overlapping phrases, the dictionaries are trained on unfiltered
text, which detects insults made of ordinary words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tillwise.llm.documents import (
    sample_labelled_documents,
    make_text_udf,
    sanitise_text,
)
from tillwise.llm.learning import fit_logistic, log_loss, sigmoid
from tillwise.llm.words import (
    find_words,
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
    iter_slices,
    extract_word_bytes,
)

_DICTIONARY_BYTES = 1 << 14
_SEGMENT_BYTES = 200
_TRAINING_WINDOWS = 1 << 16
_SLICE_BYTES = 1 << 21
# Phrases are sliding windows of six words with a stride of three.
_PHRASE_STRIDE = 3
_PHRASE_WORDS = 2 * _PHRASE_STRIDE
_SAMPLE_BYTES = 1 << 10
# zstandard stores very short inputs uncompressed. This padding makes every window worth compressing.
_PADDING = b" " + bytes(24)
# Log-odds are pooled across windows that share a prefix of one of these lengths.
_STEM_BYTES = range(4, 9)
# Expected fraction of a discriminative window's occurrences that are in toxic documents.
_MIN_PURITY = 0.9
# Savings thresholds searched during calibration. A window at the threshold is a hit; one step above, a strong hit.
_THRESHOLD_STEP = 0.05
_THRESHOLDS = [round(_THRESHOLD_STEP * steps, 2) for steps in range(3, 13)]
# A burst is the maximum hit count over this many consecutive windows, which detects toxic passages in long texts.
_BURST_WINDOWS = 256
_FOLDS = 4
# The model caches savings for this many of the most frequent words, to avoid recompressing them in every slice.
_MAX_CACHED_WORDS = 1 << 17


@dataclass(frozen=True)
class TextWindows:
    """Dictionary-encoded windows for a batch of texts, where `codes` index into `distinct`."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextWindows:
        words = [pa.array([], pa.binary())]
        counts = [np.zeros(0, np.int64)]
        for chunk in iter_slices(texts):
            spans = find_words(pc.utf8_lower(texts[chunk]), split_punctuation=True)
            words.append(extract_word_bytes(spans))
            counts.append(np.diff(spans.offsets))
        encoded = pa.concat_arrays(words).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(np.concatenate(counts)),
        )

    def subset(self, mask: np.ndarray) -> TextWindows:
        counts = np.diff(self.offsets)
        encoded = pa.array(self.codes[np.repeat(mask, counts)]).dictionary_encode()
        return TextWindows(
            self.distinct.take(encoded.dictionary),
            encoded.indices.to_numpy(),
            counts_to_offsets(counts[mask]),
        )

    def phrases(self) -> TextWindows:
        """Build overlapping multi-word windows that cover each text without crossing text boundaries."""
        lengths = np.diff(self.offsets)
        counts = np.maximum((lengths - 1) // _PHRASE_STRIDE, lengths > 0)
        offsets = counts_to_offsets(counts)
        text_ids = offsets_to_row_indices(offsets)
        starts = self.offsets[text_ids] + _PHRASE_STRIDE * (
            np.arange(len(text_ids)) - offsets[text_ids]
        )
        sizes = np.minimum(self.offsets[text_ids + 1] - starts, _PHRASE_WORDS)
        words = TextWindows(
            self.distinct,
            self.codes[concat_ranges(starts, sizes)],
            counts_to_offsets(sizes),
        )
        encoded = words.joined().dictionary_encode()
        return TextWindows(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def joined(self) -> pa.BinaryArray:
        """Join each text's windows with spaces."""
        return pc.binary_join(
            to_list_array(self.distinct.take(self.codes), self.offsets), b" "
        )


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes = b""
    ordinary: bytes = b""
    strategy: int = zstandard.STRATEGY_GREEDY
    known: pa.BinaryArray = field(
        default_factory=lambda: pa.array([], pa.binary()), compare=False
    )
    known_savings: np.ndarray = field(
        default_factory=lambda: np.zeros(0), compare=False
    )

    def savings(self, windows: TextWindows) -> np.ndarray:
        """Return the fraction of each window's compressed size saved by the toxic dictionary over the ordinary one."""
        cache_indices = (
            pc.index_in(windows.distinct, self.known).fill_null(-1).to_numpy()
        )
        is_cache_miss = cache_indices < 0
        savings = np.empty(len(cache_indices))
        savings[~is_cache_miss] = self.known_savings[cache_indices[~is_cache_miss]]
        savings[is_cache_miss] = self._measure(windows.distinct.filter(is_cache_miss))
        return savings[windows.codes]

    def knowing(self, windows: TextWindows) -> CompressionDictionaries:
        """Return a copy with savings cached for the most frequent `windows`."""
        frequent = windows.distinct.take(
            np.argsort(-np.bincount(windows.codes), kind="stable")[:_MAX_CACHED_WORDS]
        )
        return replace(self, known=frequent, known_savings=self._measure(frequent))

    def _measure(self, windows: pa.BinaryArray) -> np.ndarray:
        if not self.toxic or not len(windows):
            return np.zeros(len(windows))
        padded = pc.binary_join_element_wise(b" ", windows, _PADDING, b"")
        toxic_sizes, ordinary_sizes = (
            _compressed_sizes(padded, d, self.strategy)
            for d in (self.toxic, self.ordinary)
        )
        return 1 - toxic_sizes / ordinary_sizes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and hit thresholds (minimum savings) for words and for phrases.

    `weights` are the logistic regression coefficients that map both types of hit counts to a probability.
    """

    dictionaries: tuple[CompressionDictionaries, CompressionDictionaries]
    thresholds: tuple[float, float]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        words = TextWindows.of(texts)
        hits = [
            _count_hits(dictionaries.savings(windows), windows.offsets, threshold)
            for windows, dictionaries, threshold in zip(
                (words, words.phrases()), self.dictionaries, self.thresholds
            )
        ]
        return pa.array(
            sigmoid(_build_feature_matrix(np.diff(words.offsets), hits) @ self.weights)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 6000,
    max_bytes: int = 1 << 14,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents of at most `max_bytes` each.

    Thresholds and weights are calibrated on out-of-fold savings. Null and conflicting labels are ignored. With no
    toxic examples, the model classifies nothing as toxic.
    """
    sample = (
        sample_labelled_documents(docs, labels, label, max_examples, max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    model = train_toxicity_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    )
    # Arrow's pool would otherwise retain the training memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def train_toxicity_model(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    words = TextWindows.of(texts)
    # Add an empty text as an extra negative example, to set the baseline for texts with no hits.
    lengths = np.append(np.diff(words.offsets), 0)
    labels = np.append(is_toxic, 0.0)
    hits = [
        {threshold: np.zeros((len(labels), 2)) for threshold in _THRESHOLDS}
        for _ in range(2)
    ]
    rank_in_class = np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic))
    for fold in range(_FOLDS):
        is_held_out = rank_in_class % _FOLDS == fold
        fold_dictionaries = train_dictionaries(
            words.subset(~is_held_out), is_toxic[~is_held_out]
        )
        held_out_rows = np.flatnonzero(is_held_out)
        held_out_texts = texts.filter(is_held_out)
        for chunk in iter_slices(held_out_texts, _SLICE_BYTES):
            chunk_words = TextWindows.of(held_out_texts[chunk])
            for windows, dictionaries, counts in zip(
                (chunk_words, chunk_words.phrases()), fold_dictionaries, hits
            ):
                savings = dictionaries.savings(windows)
                for threshold in _THRESHOLDS:
                    counts[threshold][held_out_rows[chunk]] = _count_hits(
                        savings, windows.offsets, threshold
                    )

    def calibrate(
        thresholds: tuple[float, float],
    ) -> tuple[float, tuple[float, float], np.ndarray]:
        features = _build_feature_matrix(
            lengths, [counts[threshold] for counts, threshold in zip(hits, thresholds)]
        )
        weights = fit_logistic(features, labels)
        return log_loss(features @ weights, labels), thresholds, weights

    _, thresholds, weights = min(map(calibrate, product(_THRESHOLDS, repeat=2)))
    word_dictionaries, phrase_dictionaries = train_dictionaries(words, is_toxic)
    return ToxicityModel(
        (word_dictionaries.knowing(words), phrase_dictionaries), thresholds, weights
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the full text is toxic.

    Each row is scored on its text alone, without a shuffle, so ids, duplicate rows and empty input need no special
    handling. Null text is scored like empty text, which has no hits. Other columns are preserved, and an existing
    `score` column is overwritten.
    """
    return docs.withColumn(
        "score", make_text_udf(model.score, "double", _SLICE_BYTES)(sanitise_text())
    )


def train_dictionaries(
    words: TextWindows, is_toxic: np.ndarray
) -> tuple[CompressionDictionaries, CompressionDictionaries]:
    """Train and return the (word, phrase) compression dictionaries."""
    toxic = _count_distinct_successors(words, is_toxic)
    ordinary = _count_distinct_successors(words, ~is_toxic)
    is_toxic_word = _is_discriminative(words.distinct, toxic, ordinary)
    # Both phrase dictionaries share this ordinary base, so any savings come from the toxic text alone. Common words
    # repeat so often in full text that finding the longest match requires a binary tree search strategy.
    base_dictionary = _train_text_dictionary(words.subset(~is_toxic))
    return (
        CompressionDictionaries(
            _train_window_dictionary(words.distinct, toxic * is_toxic_word),
            _train_window_dictionary(words.distinct, ordinary * ~is_toxic_word),
        ),
        CompressionDictionaries(
            base_dictionary + _train_text_dictionary(words.subset(is_toxic)),
            base_dictionary,
            zstandard.STRATEGY_BTLAZY2,
        ),
    )


def _count_distinct_successors(windows: TextWindows, mask: np.ndarray) -> np.ndarray:
    """Count each window's distinct successors in the texts selected by `mask`. Duplicate texts have no effect."""
    successors = np.roll(windows.codes, -1)
    successors[windows.offsets[1:][np.diff(windows.offsets) > 0] - 1] = len(
        windows.distinct
    )
    window_mask = np.repeat(mask, np.diff(windows.offsets))
    pairs = windows.codes[window_mask].astype(np.int64) << 32 | successors[window_mask]
    pairs.sort()
    return np.bincount(
        pairs[find_run_starts(pairs)] >> 32, minlength=len(windows.distinct)
    )


def _is_discriminative(
    vocabulary: pa.BinaryArray, toxic: np.ndarray, ordinary: np.ndarray
) -> np.ndarray:
    """Test whether each window, or a stem of it, is overrepresented in toxic texts, allowing for multiple testing."""
    base_rate = min((toxic.sum() + 1) / (toxic.sum() + ordinary.sum() + 2), 0.5)
    window_log_odds = toxic * math.log(_MIN_PURITY / base_rate) + ordinary * math.log(
        (1 - _MIN_PURITY) / (1 - base_rate)
    )
    log_odds = window_log_odds
    for size in _STEM_BYTES:
        stems = (
            pc.binary_slice(vocabulary, 0, size).dictionary_encode().indices.to_numpy()
        )
        log_odds = np.maximum(log_odds, np.bincount(stems, window_log_odds)[stems])
    cutoff = min(math.log(1 + np.count_nonzero(toxic)), log_odds.max(initial=0) / 2)
    return (log_odds >= cutoff) & (window_log_odds > 0)


def _train_window_dictionary(vocabulary: pa.BinaryArray, counts: np.ndarray) -> bytes:
    """Train a dictionary on windows sampled in proportion to `counts`."""
    if not counts.any():
        return b""
    sampled_indices = np.random.default_rng(0).choice(
        len(counts), _TRAINING_WINDOWS, p=counts / counts.sum()
    )
    words = pc.binary_slice(
        vocabulary.take(sampled_indices), 0, _SEGMENT_BYTES
    ).to_numpy(zero_copy_only=False)
    samples = [b" %s " % b" ".join(row) for row in words.reshape(-1, 8)]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=_SEGMENT_BYTES, d=8
    ).as_bytes()


def _train_text_dictionary(words: TextWindows) -> bytes:
    """Train a dictionary on the deduplicated texts, preserving word order."""
    if not len(words.codes):
        return b""
    text = b" ".join([b"", *words.joined().unique().to_pylist()])
    # Repeat short input, because the trainer fails on too few samples.
    text *= math.ceil(_DICTIONARY_BYTES / len(text))
    samples = [
        text[start : start + _SAMPLE_BYTES]
        for start in range(0, len(text), _SAMPLE_BYTES)
    ]
    # A leading space makes zstandard load this as raw content without entropy tables, so two can be concatenated.
    return (
        b" "
        + zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=_SEGMENT_BYTES, d=8
        ).as_bytes()
    )


def _compressed_sizes(
    windows: pa.BinaryArray, dictionary: bytes, strategy: int
) -> np.ndarray:
    """Return each window's compressed size minus that of a padding-only frame, with a minimum of one byte."""
    # Many dictionary words share a prefix, so finding the full match requires a deep search.
    params = zstandard.ZstdCompressionParameters(
        strategy=strategy,
        window_log=17,
        hash_log=16,
        chain_log=15,
        search_log=9,
        min_match=4,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary or _PADDING)
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    lengths = pc.binary_length(windows).to_numpy()
    segments = np.column_stack([counts_to_offsets(lengths)[:-1], lengths]).astype(
        np.uint64
    )
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(windows.buffers()[2], segments.tobytes())
    )
    sizes = np.fromiter(map(len, frames), np.int64, len(windows))
    return np.maximum(sizes - len(compressor.compress(_PADDING)), 1)


def _count_hits(
    savings: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the total and burst hit counts for each text. A strong hit counts twice."""
    hits = np.digitize(savings + 1e-9, [threshold, threshold + _THRESHOLD_STEP])
    cum_hits = counts_to_offsets(hits)
    positions = np.flatnonzero(hits)
    text_ids = offsets_to_row_indices(offsets)[positions]
    burst = np.zeros(len(offsets) - 1)
    np.maximum.at(
        burst,
        text_ids,
        cum_hits[np.minimum(positions + _BURST_WINDOWS, offsets[text_ids + 1])]
        - cum_hits[positions],
    )
    return np.column_stack([np.diff(cum_hits[offsets]), burst])


def _build_feature_matrix(lengths: np.ndarray, hits: list[np.ndarray]) -> np.ndarray:
    """Build one row per text: an intercept, then log-scaled hits and bursts per window type, and word count."""
    return np.column_stack(
        [np.ones(len(lengths)), *map(np.log1p, [*hits, lengths / _BURST_WINDOWS])]
    )
