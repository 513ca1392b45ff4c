"""Vectorized word splitting and hashing, for use inside Spark tasks.

A word is a run of characters other than ASCII whitespace. Ragged results are stored as flat arrays with `offsets`:
the items of text `i` lie between `offsets[i]` and `offsets[i + 1]`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# These slice limits keep a task's intermediate arrays small, regardless of Spark's batch size.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 16

_MAX_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges into `data`, a buffer of UTF-8 texts that are each padded with a space on both sides."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` within `max_bytes` and `max_rows`. An oversized text gets its own slice."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def find_words(texts: pa.Array, split_punctuation: bool = False) -> Spans:
    """Find word spans in non-null `texts`. With `split_punctuation`, each ASCII punctuation run is a separate word."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(empty, texts, empty, space)
    byte_offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, byte_offsets[-1])
    in_word = _is_in_word(data)
    if split_punctuation:
        is_word_char = (
            ((data | 32) - np.uint8(97) < 26)
            | (data - np.uint8(48) < 10)
            | (data > 127)
        )
        is_boundary = (in_word[1:] != in_word[:-1]) | (
            is_word_char[1:] != is_word_char[:-1]
        )
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    else:
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
    return Spans(data, starts, ends, np.searchsorted(starts, byte_offsets))


def extract_word_bytes(spans: Spans) -> pa.BinaryArray:
    return to_binary_array(
        spans.data[_is_in_word(spans.data)],
        counts_to_offsets(spans.ends - spans.starts),
    )


def _is_in_word(data: np.ndarray) -> np.ndarray:
    return (data != 32) & (data - np.uint8(9) > 4)


def hash_spans(spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span, processing it in 8-byte blocks."""
    padded = np.concatenate([spans.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(spans.data) + 1, "<u8", padded, strides=(1,))
    lengths = spans.ends - spans.starts
    hashes = mix64(
        uint64_view[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_idx] - offset
        block = (
            uint64_view[spans.starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_idx] = mix64(mix64(hashes[pending_idx]) ^ block)
        pending_idx = pending_idx[remaining_bytes > 8]
    for index in pending_idx:
        hashes[index] = xxhash.xxh3_64_intdigest(
            spans.data[spans.starts[index] : spans.ends[index]]
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased words and the per-text offsets."""
    spans = find_words(pc.ascii_lower(texts))
    return hash_spans(spans), spans.offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a ragged array as raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary_array(rows: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary `rows` into values and offsets. This is the inverse of `to_binary_array`."""
    rows = rows.cast(pa.large_binary())
    _, byte_offsets, data = rows.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    offsets = (byte_offsets - byte_offsets[0]) // dtype.itemsize
    return np.frombuffer(data or b"", dtype, offsets[-1], byte_offsets[0]), offsets
