"""The filters of an exact set-similarity join between lines, for use inside tasks.

They follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With all sets in one
order, rarest token first, two similar sets must share a token in their short prefixes. The first token that they
share also bounds their overlap by what comes after it in each, and so the size that a partner can have.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillwise.llm.words import (
    to_binary_array,
    hash_words,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
    mix64,
)

_TOKEN_BITS = 40
_RANK_BITS = _TOKEN_BITS + 8
_LEVELS_PER_DOUBLING = 6
_PAIR_BATCH_SIZE = 1 << 20


def rarity_levels(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale of one byte. Level 0 means that a token occurs at most once."""
    return np.minimum(
        _LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1)), 255
    ).astype(np.uint8)


def max_occurrences(tokens: np.ndarray) -> np.ndarray:
    """How often each token of a prefix can occur at most, by the level that it carries."""
    return np.exp2(((tokens >> _TOKEN_BITS) + 1) / _LEVELS_PER_DOUBLING)


def rarity_cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Where each token is counted, in a table whose size is a power of two."""
    return (hashes & np.uint64(cells - 1)).view(np.int64)


def compute_line_signatures(
    lines: pa.Array, rarity: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, dict]:
    """The indexes of the lines that have tokens, of at most 2^16, and these columns for them.

    * `digest`, `check`: equal for lines with the same tokens in any order.
    * `size`: the number of distinct tokens.
    * `low`, `high`: a 128-bit parity bitmap of these. Two sets differ in at least as many tokens as these in bits.
    * `prefix`: the rarest tokens as eight bytes each, but for the first `skipped`, which occur nowhere else.
    """
    hashes, offsets = hash_words(lines)
    filled = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[filled], len(hashes))
    ranks = rarity[rarity_cells(hashes, len(rarity))].astype(np.uint64) << np.uint64(
        _TOKEN_BITS
    )
    ranks |= hashes & np.uint64((1 << _TOKEN_BITS) - 1)
    ordered = np.sort(
        offsets_to_row_indices(offsets).view(np.uint64) << np.uint64(_RANK_BITS) | ranks
    )
    firsts = find_run_starts(ordered)
    tokens = ordered[firsts] & np.uint64((1 << _RANK_BITS) - 1)
    bounds = np.searchsorted(firsts, offsets)
    starts, sizes = bounds[:-1], np.diff(bounds)

    bits = np.uint64(1) << (tokens & np.uint64(63))
    high = np.bitwise_xor.reduceat(
        bits * (tokens >> np.uint64(6) & np.uint64(1)), starts
    )
    prefix = sizes + 1 - _ceil_multiply(sizes, threshold)
    skipped = np.minimum(
        np.add.reduceat(tokens < 1 << _TOKEN_BITS, starts, dtype=np.int64), prefix
    )
    searched = prefix - skipped
    return filled, {
        "digest": np.add.reduceat(hashes, offsets[:-1]).view(np.int64),
        "check": np.add.reduceat(mix64(hashes), offsets[:-1]).view(np.int64),
        "size": sizes,
        "low": (np.bitwise_xor.reduceat(bits, starts) ^ high).view(np.int64),
        "high": high.view(np.int64),
        "skipped": skipped,
        "prefix": to_binary_array(
            tokens[concat_ranges(starts + skipped, searched)],
            counts_to_offsets(searched),
        ),
    }


def find_earlier_candidates(
    entries: pa.RecordBatch,
    blocks: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indexes (probe, target) within `blocks` that pass all filters, the target's line first, and their distance.

    An entry is a line (`key`, `place`, `size`, `low`, `high`) with the `position` of one of its prefix tokens. The
    pairs come in portions of bounded size.
    """
    key, place, size, position, low, high = (
        entries[name].to_numpy()
        for name in ("key", "place", "size", "position", "low", "high")
    )

    def is_after(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (key[b] < key[a]) | (key[b] == key[a]) & (place[b] < place[a])

    above = threshold.numerator
    below = threshold.denominator
    # Positional filter: the overlap is at most size - position, which suffices for partners up to this size.
    reach = (size - position) * (above + below) // above - size
    targets = np.flatnonzero(is_target)
    targets = targets[np.argsort((blocks << 32 | size)[targets])]
    ladder = (blocks << 32 | size)[targets]
    is_mutual = np.array_equal(is_probe, is_target)
    # Length filter: the partners of a probe are one stretch of its block's targets by size.
    if is_mutual:
        # The filters are symmetric, so it is enough that each pair is looked at from its smaller line.
        steps = np.flatnonzero((reach >= size)[targets])
        probes, firsts = targets[steps], steps + 1
    else:
        probes = np.flatnonzero(is_probe)
        firsts = np.searchsorted(
            ladder, (blocks << 32 | _ceil_multiply(size, threshold))[probes]
        )
    counts = np.maximum(
        np.searchsorted(ladder, ((blocks << 32) + reach)[probes], "right") - firsts, 0
    )
    portions = find_run_starts(counts_to_offsets(counts)[:-1] // _PAIR_BATCH_SIZE)[1:]
    for some, first, count in zip(
        *(np.split(values, portions) for values in (probes, firsts, counts))
    ):
        a, b = np.repeat(some, count), targets[concat_ranges(first, count)]
        distance = _hamming_distance(low, a, b) + _hamming_distance(high, a, b)
        is_close = (
            distance * (below + above) <= (below - above) * (size[a] + size[b])
        ) & (a != b)
        a, b, distance = a[is_close], b[is_close], distance[is_close]
        if is_mutual:
            in_order = is_after(a, b)
            a, b = np.where(in_order, a, b), np.where(in_order, b, a)
        passes = (size[a] <= reach[b]) & (size[b] <= reach[a]) & is_after(a, b)
        yield a[passes], b[passes], distance[passes]


def _ceil_multiply(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes * share.numerator // share.denominator)


def _hamming_distance(bitmaps: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((bitmaps[a] ^ bitmaps[b]).view(np.uint64)).astype(np.int64)
