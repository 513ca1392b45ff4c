"""Near-duplicate detection with MinHash LSH. Candidates are filtered by odd sketch and verified by exact Jaccard.

Only connected components matter, so the pairs in a bucket are never enumerated. Each bucket is merged into the
neighbourhood of its most representative member, the pivot. All members are first compared with their pivot, which
resolves most of a near-duplicate cluster in linear time. Members with too many unique shingles, such as pages that
only share a template, are also pruned in linear time. The rest are compared with their whole neighbourhood, in tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.documents import document_key, slice_batches, sanitise_text
from tillwise.llm.minhash import MinHash, shingle_sets
from tillwise.llm.tiles import as_fraction, assign_tiles, rebatch_by_key
from tillwise.llm.words import (
    WORD_PATTERN,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from tillwise.plans.graphs import connected_components
from tillwise.plans.joins import bloom_prune, lookup, lookup_counts
from tillwise.plans.stages import materialize, scratch

_SKETCH_SCHEMA = "doc_id long, key long, size long, digest binary, buckets array<long>"
# A document's weight in a tile is its shingle count plus this overhead for its sketch and comparisons.
_DOCUMENT_WEIGHT = 256
_MAX_BATCH_ROWS = 2048


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    risk: float = 2e-7,
    tile_shingles: int = 1 << 17,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component)
    and `kept` (whether that is the document's own id). Words are split on ASCII whitespace, with A-Z lowercased.

    There are no false positives. LSH banding and the sketch filter each miss a pair exactly at the threshold with
    probability at most `risk`, and more similar pairs far less often. `tile_shingles` only sizes the units of work.

    A text shorter than a shingle counts as one shingle. A text that is null or has no words matches nothing.
    Duplicate rows get identical results. Edges refer to ids, so different texts with the same smallest id end up in
    one component. Rows without an id use a surrogate key. Other columns are ignored, and empty input returns no rows.
    """
    ratio = as_fraction(threshold)
    scheme = MinHash.for_threshold(threshold, risk)
    matcher = _TileMatcher(
        shingle_words, scheme, scheme.lowest_estimate(threshold, risk), ratio
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), document_key(), sanitise_text().alias("text")
    )

    with scratch(docs.sparkSession) as persist:
        sketches = persist(
            texts.mapInArrow(
                partial(_compute_sketches, shingle_words=shingle_words, scheme=scheme),
                _SKETCH_SCHEMA,
            )
        )
        distinct = sketches.filter("size > 0").groupBy("digest")
        distinct = persist(
            distinct.agg(
                F.min("key").alias("key"),
                *(F.first(c).alias(c) for c in ("size", "buckets"))
            )
        )
        members = persist(_assign_pivots(distinct, persist))
        # Shuffle the text rather than its shingle hashes, which are twice the size.
        member_texts = persist(
            bloom_prune(texts.drop("doc_id"), members, "key").filter(
                F.col("text").rlike(WORD_PATTERN)
            )
        )

        def find_edges(candidates: DataFrame) -> DataFrame:
            tiles = assign_tiles(
                candidates,
                "pivot",
                ["key"],
                F.col("size") + _DOCUMENT_WEIGHT,
                tile_shingles,
            )
            tile_texts = tiles.join(
                bloom_prune(member_texts, candidates, "key").distinct(), "key"
            ).repartition("tile")
            return persist(
                tile_texts.sortWithinPartitions("tile").mapInArrow(
                    matcher.links, "a long, b long"
                )
            )

        pivot_edges = find_edges(
            members.selectExpr("*", "key AS label", "key = pivot AS is_probe")
        )
        unresolved = persist(_label_unresolved_members(members, pivot_edges))
        remaining_edges = find_edges(
            persist(_prune_candidates(unresolved, member_texts, shingle_words, ratio))
        )
        components = connected_components(
            pivot_edges.union(remaining_edges)
        ).withColumnRenamed("node", "key")
        clusters = distinct.join(components, "key", "left").selectExpr(
            "digest", "coalesce(component, key) AS component"
        )
        result = lookup(sketches.drop("buckets"), clusters, "digest", "left")
        result = result.withColumn("component_id", F.coalesce("component", "key"))
        return materialize(
            result.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "component_id",
                "key = component_id AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`, with all their columns."""
    clusters = find_near_duplicates(
        docs.select(document_key().alias("doc_id"), "text"), **options
    )
    # Most documents are kept, so anti-join on the dropped keys, which may be few enough to avoid shuffling the corpus.
    keep_flags = clusters.groupBy(F.col("doc_id").alias("key")).agg(
        F.bool_or("kept").alias("kept")
    )
    dropped = materialize(keep_flags.filter("NOT kept"))
    return (
        docs.select(F.struct("*").alias("row"), document_key())
        .join(dropped, "key", "left_anti")
        .select("row.*")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the size, digest and LSH buckets of each text's shingle set. An empty set has no buckets."""
    for batch in slice_batches(batches, max_rows=_MAX_BATCH_ROWS):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        buckets = scheme.buckets(
            scheme.samples(shingles, counts_to_offsets(sizes[sizes > 0]))
        )
        bucket_lists = to_list_array(
            buckets.ravel(), counts_to_offsets(sizes > 0) * scheme.bands
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "size": sizes,
                "digest": digests,
                "buckets": bucket_lists,
            }
        )


def _assign_pivots(
    sketches: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (`pivot`, `key`, `size`) rows such that any two sets that share a bucket also share a pivot.

    A bucket's pivot is the member whose shared buckets have the largest total size, so the buckets of one cluster
    tend to select the same pivot.
    """
    entries = sketches.select("key", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = persist(entries.groupBy("bucket").count().filter("count > 1"))
    collisions = lookup_counts(
        bloom_prune(entries, shared_buckets, "bucket"), shared_buckets, "bucket"
    )
    collisions = persist(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("key"))
        ).drop("count")
    )
    pivots = collisions.groupBy("bucket").agg(
        F.expr("min_by(key, struct(-company, key)) AS pivot")
    )
    return (
        lookup(collisions, persist(pivots), "bucket")
        .select("pivot", "key", "size")
        .distinct()
    )


def _label_unresolved_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Label members so that equal labels imply the same component, and mark the probes.

    A set's label is the highest-degree pivot it has an edge to. A member is a probe unless it has the most common
    label in its neighbourhood. Neighbourhoods of two members are already resolved.
    """
    edges = pivot_edges.union(pivot_edges.selectExpr("a", "a AS b").distinct())
    edges_with_degree = lookup(edges, edges.groupBy("a").count(), "a")
    labels = edges_with_degree.groupBy(F.col("b").alias("key")).agg(
        F.expr("min_by(a, struct(-count, a)) AS label")
    )
    labelled = (
        members.filter("key <> pivot")
        .join(labels, "key", "left")
        .withColumn("label", F.coalesce("label", "key"))
    )
    label_counts = labelled.groupBy("pivot", "label").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    pivot_stats = label_counts.groupBy("pivot").agg(
        F.expr("min_by(label, struct(-count, label)) AS commonest"),
        F.count("*").alias("labels"),
        F.min("size").alias("smallest"),
    )
    unresolved = lookup(
        labelled, pivot_stats.filter("labels > 1"), "pivot", traffic=members
    )
    return unresolved.selectExpr(
        "pivot", "key", "size", "smallest", "label", "label <> commonest AS is_probe"
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Keep the `members` with enough shared shingles to reach `threshold` against a set of size `smallest` or more."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    sets = bloom_prune(texts, members, "key").mapInArrow(
        compute_shingles, "key long, shingles array<long>"
    )
    postings = sets.selectExpr(
        "xxhash64(key, bigint(size(shingles))) AS holder",
        "explode(shingles) AS shingle",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last")
    )
    unique_counts = shingle_stats.filter("holder = last").groupBy("holder").count()
    with_counts = members.withColumn("holder", F.xxhash64("key", "size")).join(
        unique_counts, "holder", "left"
    )
    max_overlap, (numerator, denominator) = (
        F.col("size") - F.coalesce("count", F.lit(0)),
        threshold.as_integer_ratio(),
    )
    min_union = F.col("size") + F.greatest("smallest", max_overlap) - max_overlap
    return with_counts.filter(
        max_overlap * denominator >= min_union * numerator
    ).select("pivot", "key", "size", "label", "is_probe")


@dataclass(frozen=True)
class _TileMatcher:
    """Finds matching pairs within tiles, filtering by odd sketch and then verifying against the full shingle sets."""

    shingle_words: int
    scheme: MinHash
    lowest_estimate: float
    threshold: Fraction

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            sets_and_sketches = self._sets_and_sketches(batch["text"])
            edges = []
            for start, end in pairwise(
                [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
            ):
                edges += self._spanning_links(
                    batch[start:end], *zip(*islice(sets_and_sketches, end - start))
                )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    def _sets_and_sketches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_slices(texts, max_rows=_MAX_BATCH_ROWS):
            shingles, offsets = shingle_sets(texts[chunk], self.shingle_words)
            sketches = self.scheme.odd_sketches(self.scheme.samples(shingles, offsets))
            yield from zip(np.split(shingles, offsets[1:-1]), sketches.view(np.uint64))

    def _spanning_links(
        self, tile: pa.RecordBatch, sets: tuple, sketches: tuple
    ) -> Iterator[tuple[int, int]]:
        """Yield the (probe, target) edges of a spanning forest of the matches, so fewer edges than members."""
        keys, labels, is_probe, is_target = (
            tile[name].to_numpy(zero_copy_only=False, writable=True)
            for name in ("key", "label", "is_probe", "is_target")
        )
        sketches = np.stack(sketches)
        shingles = np.concatenate(sets)
        sizes = np.array([len(s) for s in sets])
        offsets = counts_to_offsets(sizes)
        for probe in np.flatnonzero(is_probe):
            targets = np.flatnonzero(is_target & (labels != labels[probe]))
            hamming_distance = np.bitwise_count(
                sketches[targets] ^ sketches[probe]
            ).sum(axis=1)
            targets = targets[
                self.scheme.similarity(hamming_distance) >= self.lowest_estimate
            ]
            if not len(targets):
                continue
            probe_set = sets[probe]
            target_shingles = shingles[concat_ranges(offsets[targets], sizes[targets])]
            is_shared = (
                probe_set.take(np.searchsorted(probe_set, target_shingles), mode="clip")
                == target_shingles
            )
            overlaps = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            union_sizes = sizes[probe] + sizes[targets] - overlaps
            matches = targets[
                overlaps * self.threshold.denominator
                >= union_sizes * self.threshold.numerator
            ]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
            yield from ((keys[probe], key) for key in keys[matches[first_indices]])
