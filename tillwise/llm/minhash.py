"""Shingle sets, their MinHash samples, and the odd sketches folded from these, for use inside tasks.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit for each sample. Samples that two sets share cancel in the XOR of their sketches, so its population
count tells how many differ, and does so most precisely where the sets are nearly equal.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm.words import hash_words, counts_to_offsets, concat_ranges, mix64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of `width` words. A shorter text is one shingle."""
    words, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    # Zeros behind each text fill up the shingle of a short one.
    gaps = (width - 1) * np.arange(len(offsets))
    padded = np.zeros(len(words) + gaps[-1], np.uint64)
    padded[concat_ranges((offsets + gaps)[:-1], lengths)] = words
    rolling = padded
    for step in range(1, width):
        rolling = mix64(rolling[:-1]) ^ padded[step:]
    shingles = mix64(rolling[concat_ranges((offsets + gaps)[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], counts_to_offsets(is_new)[offsets]


@dataclass(frozen=True)
class MinHash:
    """Takes `bands` times `rows` samples of a set, and folds them into `sketch_bits`.

    Two sets of similarity s share no band with probability (1 - s^rows)^bands. For the defaults that is 1.3e-7 at
    s = 0.8, and 7e-11 at s = 0.85. A lower threshold needs fewer rows or more bands.
    """

    bands: int = 40
    rows: int = 5
    sketch_bits: int = 1024

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each non-empty set, its least value under each permutation, hashed together with the permutation."""
        seeds = mix64(np.arange(self.bands * self.rows, dtype=np.uint64))
        factors = seeds.astype(np.uint32) | 1
        shifts = (seeds >> np.uint64(32)).astype(np.uint32)
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        least = np.empty((len(seeds), len(offsets) - 1), np.uint32)
        for factor, shift, row in zip(factors, shifts, least):
            np.add(np.multiply(values, factor, permuted), shift, permuted)
            np.minimum.reduceat(permuted, offsets[:-1], out=row)
        return mix64(np.ascontiguousarray(least.T) ^ seeds)

    def buckets(self, samples: np.ndarray) -> np.ndarray:
        return (
            samples.reshape(len(samples), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """A row of bytes per set."""
        bits = (samples % np.uint64(self.sketch_bits)).astype(np.int64)
        cells = bits + self.sketch_bits * np.arange(len(samples))[:, None]
        flips = np.bincount(cells.ravel(), minlength=self.sketch_bits * len(samples))
        return np.packbits(flips.astype(np.uint8) & 1).reshape(
            len(samples), self.sketch_bits // 8
        )

    def similarity(self, differing_bits: np.ndarray) -> np.ndarray:
        """The Jaccard similarity that so many ones in the XOR of two odd sketches point to."""
        even_share = np.maximum(1 - 2 * differing_bits / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.bands * self.rows) * np.log(even_share), 0
        )

    def lowest_estimate(self, similarity: float, risk: float) -> float:
        """Sets of this similarity get a lower estimate with a probability of at most `risk`.

        Each sample differs with probability 1 - similarity, and then flips two random bits of the XOR. Following
        these flips gives the exact distribution of its population count.
        """
        ones = np.arange(self.sketch_bits + 1)
        chances = (ones == 0).astype(float)

        def flip(before: np.ndarray) -> np.ndarray:
            clears = before * ones / self.sketch_bits
            return np.roll(clears, -1) + np.roll(before - clears, 1)

        for _ in range(self.bands * self.rows):
            chances = similarity * chances + (1 - similarity) * flip(flip(chances))
        at_least = np.cumsum(chances[::-1])[::-1]
        return float(self.similarity(ones[at_least > risk].max()))

    @classmethod
    def for_threshold(
        cls, similarity: float, risk: float, samples: int = 200
    ) -> "MinHash":
        """The most selective banding of about `samples` that misses such a pair with a chance of at most `risk`."""
        for rows in range(min(samples, 16), 0, -1):
            if (scheme := cls(samples // rows, rows)).miss_chance(similarity) <= risk:
                return scheme
        return cls(math.ceil(math.log(risk) / math.log(1 - similarity)), 1)
