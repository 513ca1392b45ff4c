"""A byte-level BPE vocabulary, and merging the bytes of many pre-tokens at once inside a task."""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.words import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)

# Short pieces are merged side by side, one merge of each per step. Longer ones would need too many steps.
_MAX_SHORT_PIECE_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens as bytes. The rank of a token is its id, and the merge that makes the lowest rank comes first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        merges = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._merges = merges
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int64)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a rank file, which has a token in Base64 and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """The ids of each row of pre-tokens. Each distinct pre-token is merged once."""
        coded = pieces.flatten().dictionary_encode()
        ids = self._encode_distinct(coded.dictionary.cast(pa.binary())).take(
            coded.indices
        )
        return to_list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[
                counts_to_offsets(pieces.value_lengths().to_numpy())
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each row of ids, joined as they are. A token may hold just a part of a character."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, bounds = _get_bytes_and_offsets(tokens)
        return to_binary_array(
            data, bounds[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )

    def _encode_distinct(self, pieces: pa.BinaryArray) -> pa.ListArray:
        own_id = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_SHORT_PIECE_BYTES
        whole, short, long = map(
            np.flatnonzero,
            (own_id >= 0, (own_id < 0) & ~is_long, (own_id < 0) & is_long),
        )
        parts = [
            to_list_array(own_id[whole].astype(np.int32), np.arange(len(whole) + 1)),
            self._merge_side_by_side(pieces.take(short)),
            pa.array(
                [self._merge_by_heap(piece) for piece in pieces.take(long).to_pylist()],
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([whole, short, long]), kind="stable")
        )

    def _merge_side_by_side(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, bounds = _get_bytes_and_offsets(pieces)
        result = np.empty(len(data), np.int32)
        result_sizes = np.zeros(len(pieces), np.int64)
        active = np.arange(len(pieces))
        sizes = np.diff(bounds)
        ids = self._byte_ids[data]
        # ranks[i] is the token that ids[i] and ids[i + 1] would make.
        ranks = self._rank(ids, np.roll(ids, -1))
        while len(active):
            offsets = counts_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            is_done = best >> 32 == _NO_MERGE
            goes = np.repeat(is_done, sizes)
            result[concat_ranges(bounds[active[is_done]], sizes[is_done])] = ids[goes]
            result_sizes[active[is_done]] = sizes[is_done]

            at = best[~is_done] & 0xFFFFFFFF
            ids[at], goes[at + 1] = ranks[at], True
            ranks[at] = self._rank(ids[at], ids.take(at + 2, mode="wrap"))
            ranks[at - 1] = self._rank(ids[at - 1], ids[at])
            active = active[~is_done]
            sizes = sizes[~is_done] - 1
            ids = ids[~goes]
            ranks = ranks[~goes]
        return to_list_array(
            result[concat_ranges(bounds[:-1], result_sizes)],
            counts_to_offsets(result_sizes),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge one piece of any length in O(n log n). Merged places, and the two ends, hold the id -1."""
        ids = [-1, *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        before = list(range(-1, len(ids) - 1))
        after = list(range(1, len(ids) + 1))
        waiting: list[int] = []

        def rank_at(place: int) -> int | None:
            return self._merges.get(ids[place] << 32 | ids[after[place]])

        def offer(place: int) -> None:
            if (rank := rank_at(place)) is not None:
                heapq.heappush(waiting, rank << 32 | place)

        for place in range(1, len(piece)):
            offer(place)
        while waiting:
            rank, place = divmod(heapq.heappop(waiting), 1 << 32)
            if rank_at(place) == rank:
                gone = after[place]
                ids[place], ids[gone] = rank, -1
                after[place], before[after[gone]] = after[gone], place
                offer(before[place])
                offer(place)
        return [token for token in ids if token >= 0]


def _get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an unsliced array, and the offsets of its values."""
    bounds = counts_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
