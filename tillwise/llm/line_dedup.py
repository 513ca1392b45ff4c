"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

One earlier match is enough to remove a line, so the join runs in two passes. The first verifies only each line's best
candidate, and searches high-frequency tokens only within blocks, whose first lines are then compared with each other.
This resolves nearly all duplicates in linear time. The second pass checks the unresolved lines against all of their
candidates.

A line has one index entry per prefix token. Entries are small and numerous, so the first pass packs those for the
same task into one row before the shuffle. Only the few that belong to a candidate pair, or were not fully searched,
are passed downstream.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import (
    document_key,
    let,
    slice_batches,
    text_version,
    sanitise_text,
)
from tillwise.llm.prefix_filter import (
    compute_line_signatures,
    find_earlier_candidates,
    max_occurrences,
    rarity_cells,
    rarity_levels,
)
from tillwise.llm.tiles import (
    as_fraction,
    coalesce_batches,
    assign_tiles,
    rebatch_by_key,
)
from tillwise.llm.words import (
    WORD_PATTERN,
    to_binary_array,
    find_words,
    from_binary_array,
    hash_words,
    offsets_to_row_indices,
    find_run_starts,
    mix64,
    iter_slices,
    extract_word_bytes,
)
from tillwise.plans.joins import bloom_prune, fits_broadcast, lookup
from tillwise.plans.stages import materialize, scratch

# A line is identified by its document key and `place`: the text version in the high 32 bits, line number in the low 32.
_LINE_KEY_COLUMNS = ["key", "place"]
_SIGNATURE_SCHEMA = "key long, place long, digest long, check long, size long, low long, high long, skipped long, prefix binary"
# Columns shared by all entries of a line.
_LINE_SUMMARY_COLUMNS = [*_LINE_KEY_COLUMNS, "size", "low", "high"]
_ENTRY_DTYPE = np.dtype(
    {
        "names": ["token", *_LINE_KEY_COLUMNS, "low", "high", "size", "position"],
        "formats": ["<i8"] * 5 + ["<i4"] * 2,
    }
)
_CANDIDATE_SCHEMA = (
    "token long, key long, place long, low long, high long, size long, position long, "
    "is_hopeful boolean, distance long, earlier_key long, earlier_place long"
)
_PAIR_SCHEMA = "key long, place long, earlier_key long, earlier_place long"
# Sentinel that replaces the prefix of a line with the same token set as an earlier one. No token has this value.
_DUPLICATE_MARKER = -1
_SEGMENT_CELLS = 1 << 16
# Tokens are hashed into partitions of about this many blocks of entries. A task holds one partition at a time.
_BLOCKS_PER_PARTITION = 128
# A prefix is a fixed fraction of the line plus one token. Partitions are sized for lines of this length.
_SHORT_LINE_TOKENS = 16
_BUFFER_BYTES = 1 << 21

Materializer = Callable[[DataFrame], DataFrame]


def dedupe_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 24, block: int = 1024
) -> DataFrame:
    """Remove each line whose token set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are split on line feeds and ordered by `doc_id`, then line number. The earlier line may itself be removed.
    Tokens are split on ASCII whitespace, with A-Z lowercased. Returns the input rows with the deduplicated `text`,
    `n_lines` (the number of input lines with tokens) and `removed_lines` (zero-based numbers of the removed lines).

    Neither `rarity_bits` nor `block` changes the result. Tokens are counted in 2^`rarity_bits` hash cells, and every
    task receives one byte per cell; more cells identify rare tokens more accurately. A task compares about `block`
    lines at a time.

    Lines without tokens are always kept, and a null text stays null. Rows with the same id and text are treated as
    one document and get the same result. Different texts with the same id are ordered by a hash, and null ids sort
    last. Other columns are passed through unless an output column has the same name. An empty input returns no rows.
    """
    ratio = as_fraction(threshold)
    texts = docs.select(document_key(), text_version(), sanitise_text().alias("text"))
    with scratch(docs.sparkSession) as persist:
        rarity, num_tokens = _compute_token_rarity(
            texts, max(1 << rarity_bits, _SEGMENT_CELLS)
        )
        # The duplicates a task marks locally depend on row order, so sort to keep retries deterministic.
        sorted_texts = texts.sortWithinPartitions("key", "version")
        signatures = sorted_texts.mapInArrow(
            partial(_compute_signatures, rarity=rarity, ratio=ratio), _SIGNATURE_SCHEMA
        )
        entries = persist(
            _find_initial_candidates(signatures, num_tokens, ratio, block)
        )
        exact_duplicates = entries.filter(F.col("token") == _DUPLICATE_MARKER).select(
            _LINE_KEY_COLUMNS
        )
        candidates = persist(
            _group_by_line(entries.filter(F.col("token") != _DUPLICATE_MARKER))
        )
        lines = persist(_fetch_line_texts(candidates, texts))

        # A line can only be the best candidate for lines in its own blocks, so these pairs have no hot key.
        near_duplicates = persist(
            _verify_pairs(
                _select_best_pairs(candidates, ratio, block, persist),
                lines,
                DataFrame.join,
                ratio,
            )
        )
        remaining_pairs = persist(
            _find_all_candidate_pairs(
                candidates, near_duplicates, ratio, block, persist
            )
        )
        removed = exact_duplicates.union(near_duplicates).union(
            _verify_pairs(
                remaining_pairs, lines, partial(lookup, traffic=remaining_pairs), ratio
            )
        )
        removed = removed.groupBy(
            "key", F.shiftright("place", 32).cast("int").alias("version")
        )
        removed = materialize(
            removed.agg(
                F.expr("sort_array(collect_set(int(place & 2147483647))) AS removed")
            )
        )
    return _remove_lines(docs, removed)


def _compute_token_rarity(texts: DataFrame, num_cells: int) -> tuple[np.ndarray, int]:
    """Return the rarity level of each hash cell and the total token count.

    Hash collisions overestimate token frequencies, which only adds candidates and does not affect the result.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.uint32)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                rarity_cells(hash_words(batch["text"])[0], num_cells),
                np.uint32(1),
            )
        for segment, segment_counts in enumerate(counts.reshape(-1, _SEGMENT_CELLS)):
            if len(used_cells := np.flatnonzero(segment_counts != 0).astype(np.uint16)):
                yield pa.record_batch(
                    {
                        "segment": [segment],
                        "used": [used_cells.tobytes()],
                        "counts": [segment_counts[used_cells].tobytes()],
                    }
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = totals.setdefault(
                row["segment"], np.zeros(_SEGMENT_CELLS, np.int64)
            )
            total[np.frombuffer(row["used"], np.uint16)] += np.frombuffer(
                row["counts"], np.uint32
            )
        for segment, total in totals.items():
            levels = rarity_levels(total).tobytes()
            yield pa.record_batch(
                {"segment": [segment], "levels": [levels], "tokens": [total.sum()]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "segment long, used binary, counts binary"
    )
    segments = partial_counts.repartition("segment").mapInArrow(
        merge_counts, "segment long, levels binary, tokens long"
    )
    rarity = np.zeros((num_cells // _SEGMENT_CELLS, _SEGMENT_CELLS), np.uint8)
    total_tokens = 0
    for segment, levels, num_tokens in segments.collect():
        rarity[segment] = np.frombuffer(levels, np.uint8)
        total_tokens += num_tokens
    return rarity.ravel(), total_tokens


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compute signatures for lines with tokens. Nearby exact duplicates are marked map-side to avoid skew."""

    def iter_signatures() -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            split_texts = pc.split_pattern(batch["text"], "\n")
            lines = split_texts.flatten()
            offsets = split_texts.offsets.to_numpy()
            row_idx = offsets_to_row_indices(offsets)
            keys = batch["key"].to_numpy()[row_idx]
            places = (
                batch["version"].to_numpy().astype(np.int64)[row_idx] << 32
                | np.arange(len(lines)) - offsets[row_idx]
            )
            for chunk in iter_slices(lines):
                nonblank_idx, columns = compute_line_signatures(
                    lines[chunk], rarity, ratio
                )
                if len(nonblank_idx):
                    yield pa.record_batch(
                        {
                            "key": keys[chunk][nonblank_idx],
                            "place": places[chunk][nonblank_idx],
                            **columns,
                        }
                    )

    return map(
        _mark_exact_duplicates, coalesce_batches(iter_signatures(), _BUFFER_BYTES)
    )


def _mark_exact_duplicates(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Drop repeated rows from `lines` and mark each line that has the same token set as an earlier one.

    Only the first line with a given token set can be kept or is needed as a candidate. The others get the duplicate
    marker and a digest derived from their line key.
    """
    columns = [lines[name].to_numpy() for name in ("place", "key", "check", "digest")]
    order = np.lexsort(columns)
    same_place, same_key, same_check, same_digest = (
        np.append(False, np.diff(values[order]) == 0) for values in columns
    )
    is_distinct = ~(same_place & same_key & same_check & same_digest)
    lines, is_duplicate = (
        lines.take(order[is_distinct]),
        (same_check & same_digest)[is_distinct],
    )
    marked_columns = {
        "digest": np.where(
            is_duplicate,
            _hash_line_keys(lines).view(np.int64),
            lines["digest"].to_numpy(),
        ),
        "prefix": pc.if_else(
            is_duplicate, np.int64(_DUPLICATE_MARKER).tobytes(), lines["prefix"]
        ),
    }
    return pa.record_batch(
        dict(zip(lines.schema.names, lines.columns)) | marked_columns
    )


def _hash_line_keys(lines: pa.RecordBatch) -> np.ndarray:
    key, place = (lines[name].to_numpy().view(np.uint64) for name in _LINE_KEY_COLUMNS)
    return mix64(mix64(key) ^ place)


def _find_initial_candidates(
    lines: DataFrame, num_tokens: int, ratio: Fraction, block: int
) -> DataFrame:
    """Return the candidates from one search within blocks, plus an entry for each exact duplicate.

    `num_tokens` is the total token count of `lines`, used to choose the number of partitions.
    """
    capacity = block * _BLOCKS_PER_PARTITION
    estimated_entries = num_tokens * (1 - ratio + Fraction(1, _SHORT_LINE_TOKENS))
    num_partitions = max(
        math.ceil(estimated_entries / capacity),
        lines.sparkSession.sparkContext.defaultParallelism,
    )

    def search_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part"):
            entries, offsets = from_binary_array(batch["entries"], _ENTRY_DTYPE)
            for partition in np.split(
                entries, offsets[find_run_starts(batch["part"].to_numpy())[1:]]
            ):
                partition = partition.take(np.argsort(partition["token"]))
                by_token = pa.record_batch(
                    {
                        name: partition[name].astype(np.int64)
                        for name in _ENTRY_DTYPE.names
                    }
                )
                num_duplicates = np.searchsorted(
                    by_token["token"].to_numpy(), _DUPLICATE_MARKER, "right"
                )
                nulls = pa.nulls(num_duplicates, pa.int64())
                yield _append_candidate_columns(
                    by_token[:num_duplicates],
                    np.zeros(num_duplicates, bool),
                    nulls,
                    nulls,
                    nulls,
                )
                yield _find_block_candidates(
                    by_token[num_duplicates:],
                    _compute_salt_counts(partition["token"][num_duplicates:], capacity)
                    > 1,
                    ratio,
                    block,
                )

    by_digest = lines.repartition("digest").sortWithinPartitions("digest")
    packed = by_digest.mapInArrow(
        partial(_pack_entries, parts=num_partitions, capacity=capacity),
        "part long, entries binary",
    )
    return (
        packed.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(search_partitions, _CANDIDATE_SCHEMA)
    )


def _compute_salt_counts(tokens: np.ndarray, capacity: int) -> np.ndarray:
    """Return the number of salts per token, so that no partition gets much more than `capacity` of its entries."""
    return np.ceil(max_occurrences(tokens) / capacity).astype(np.uint64)


def _pack_entries(
    batches: Iterator[pa.RecordBatch], parts: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack the `entries` of many lines into one row per partition (`part`).

    The partition depends only on the entry, so the assignment is deterministic across retries.
    """
    for batch in map(
        _mark_exact_duplicates,
        coalesce_batches(rebatch_by_key(batches, "digest"), _BUFFER_BYTES),
    ):
        for lines in (
            batch[chunk] for chunk in iter_slices(batch["prefix"], _BUFFER_BYTES)
        ):
            tokens, offsets = from_binary_array(lines["prefix"], _ENTRY_DTYPE["token"])
            line_idx = offsets_to_row_indices(offsets)
            salt = _hash_line_keys(lines)[line_idx] % np.where(
                tokens == _DUPLICATE_MARKER,
                np.uint64(parts),
                _compute_salt_counts(tokens, capacity),
            )
            partition_ids = (
                (mix64(tokens.view(np.uint64)) + salt) % np.uint64(parts)
            ).astype(np.min_scalar_type(parts))

            order = np.argsort(partition_ids, kind="stable")
            line_idx = line_idx[order]
            partition_ids = partition_ids[order].astype(np.int64)
            entries = np.empty(len(order), _ENTRY_DTYPE)
            entries["token"] = tokens[order]
            entries["position"] = (
                order + (lines["skipped"].to_numpy() - offsets[:-1])[line_idx]
            )
            for name in _LINE_SUMMARY_COLUMNS:
                entries[name] = lines[name].to_numpy()[line_idx]
            starts = find_run_starts(partition_ids)
            packed = to_binary_array(entries, np.append(starts, len(partition_ids)))
            yield pa.record_batch({"part": partition_ids[starts], "entries": packed})


def _select_best_pairs(
    candidates: DataFrame, ratio: Fraction, block: int, persist: Materializer
) -> DataFrame:
    """Pair each line with the best earlier candidate found for it. A line is the later side of at most one pair.

    The first line of a block has no earlier candidate in it, so lines without one are regrouped into new blocks. Each
    round shrinks a large group by a factor of `block`. Rounds continue while the pair count exceeds `block` and is at
    most half that of the previous round.
    """
    pair_dfs, pair_count = [], math.inf
    while True:
        pair_dfs.append(
            candidates.filter("best IS NOT NULL").select(
                *_LINE_KEY_COLUMNS, "best.earlier_key", "best.earlier_place"
            )
        )
        previous_count = pair_count
        pair_count = pair_dfs[-1].count()
        if not block < pair_count <= previous_count / 2:
            return reduce(DataFrame.union, pair_dfs)
        entries = (
            candidates.filter("best IS NULL")
            .select(*_LINE_SUMMARY_COLUMNS, F.inline("entries"))
            .filter("is_hopeful")
        )
        by_token = (
            entries.select(*_ENTRY_DTYPE.names)
            .repartitionByRange("token", *_LINE_KEY_COLUMNS)
            .sortWithinPartitions("token")
        )
        candidates = persist(
            _group_by_line(
                by_token.mapInArrow(
                    partial(_find_range_candidates, ratio=ratio, block=block),
                    _CANDIDATE_SCHEMA,
                )
            )
        )


def _find_range_candidates(
    batches: Iterator[pa.RecordBatch], ratio: Fraction, block: int
) -> Iterator[pa.RecordBatch]:
    """Find candidates within a range partition, whose first and last tokens may span adjacent partitions."""
    token_batches = rebatch_by_key(batches, "token", block)
    batch, is_first = next(token_batches, None), True
    while batch is not None:
        next_batch = next(token_batches, None)
        tokens = batch["token"].to_numpy()
        spans_partitions = (tokens == tokens[0]) & is_first | (tokens == tokens[-1]) & (
            next_batch is None
        )
        yield _find_block_candidates(batch, spans_partitions, ratio, block)
        batch, is_first = next_batch, False


def _find_block_candidates(
    entries: pa.RecordBatch, spans_partitions: np.ndarray, ratio: Fraction, block: int
) -> pa.RecordBatch:
    """Filter token-sorted `entries` to those that may be in a match, adding the closest candidate in their block.

    `is_hopeful` flags entries that may be the later side of a match. This includes entries with no candidate here
    whose token has more than `block` entries or `spans_partitions`.
    """
    run_offsets = np.append(find_run_starts(entries["token"].to_numpy()), len(entries))
    run_ids = offsets_to_row_indices(run_offsets)
    all_rows_mask = np.ones(len(entries), bool)
    block_ids = (
        np.arange(len(entries))
        - (np.arange(len(entries)) - run_offsets[run_ids]) % block
    )

    no_match = np.iinfo(np.int64).max
    best = np.full(len(entries), no_match)
    is_candidate = np.zeros(len(entries), bool)
    for probes, targets, distances in find_earlier_candidates(
        entries, block_ids, all_rows_mask, all_rows_mask, ratio
    ):
        np.minimum.at(best, probes, distances << 32 | targets)
        is_candidate[targets] = True
    may_be_duplicate = (
        (best != no_match) | (np.diff(run_offsets) > block)[run_ids] | spans_partitions
    )
    selected = np.flatnonzero(may_be_duplicate | is_candidate)
    distance, target_idx = (
        pa.array(values, mask=best[selected] == no_match)
        for values in np.divmod(best[selected], 1 << 32)
    )
    earlier_keys = (entries[name].take(target_idx) for name in _LINE_KEY_COLUMNS)
    return _append_candidate_columns(
        entries.take(selected), may_be_duplicate[selected], distance, *earlier_keys
    )


def _append_candidate_columns(
    entries: pa.RecordBatch, *candidate_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    names = [
        *entries.schema.names,
        "is_hopeful",
        "distance",
        "earlier_key",
        "earlier_place",
    ]
    return pa.record_batch([*entries.columns, *candidate_columns], names)


def _group_by_line(candidates: DataFrame) -> DataFrame:
    """Aggregate to one row per line, with its `entries` and their `best` candidate, if any."""
    candidate = F.when(
        F.col("distance").isNotNull(),
        F.struct("distance", "earlier_key", "earlier_place"),
    )
    entries = F.collect_list(F.struct("token", "position", "is_hopeful"))
    # A line's entries are in different tasks, so partial aggregation before the shuffle would not help.
    return (
        candidates.repartition(*_LINE_KEY_COLUMNS)
        .groupBy(_LINE_SUMMARY_COLUMNS)
        .agg(F.min(candidate).alias("best"), entries.alias("entries"))
    )


def _find_all_candidate_pairs(
    candidates: DataFrame,
    duplicates: DataFrame,
    ratio: Fraction,
    block: int,
    persist: Materializer,
) -> DataFrame:
    """Pair each line not already in `duplicates` with every earlier line that passes the candidate filters."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_ids = offsets_to_row_indices(
                np.append(find_run_starts(batch["tile"].to_numpy()), len(batch))
            )
            role_masks = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_probe", "is_target")
            )
            for probes, targets, _ in find_earlier_candidates(
                batch, tile_ids, *role_masks, ratio
            ):
                columns = [
                    batch[name].take(side)
                    for side in (probes, targets)
                    for name in _LINE_KEY_COLUMNS
                ]
                yield pa.record_batch(
                    columns, [*_LINE_KEY_COLUMNS, "earlier_key", "earlier_place"]
                )

    flagged = candidates.join(
        duplicates.withColumn("is_settled", F.lit(True)), _LINE_KEY_COLUMNS, "left"
    ).select("*", F.inline("entries"))
    entries = persist(
        flagged.selectExpr(
            *_ENTRY_DTYPE.names, "is_hopeful AND is_settled IS NULL AS is_probe"
        )
    )
    tiles = assign_tiles(entries, "token", _LINE_KEY_COLUMNS, F.lit(1), block)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_tiles, _PAIR_SCHEMA)
        .distinct()
    )


def _fetch_line_texts(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the lines in `line_keys`, plus a few Bloom filter false positives, each with its text as `line`."""
    lines = bloom_prune(texts, line_keys, "key").selectExpr(
        "key", "version", "posexplode(split(text, '\\n')) AS (number, line)"
    )
    lines = lines.selectExpr(
        "key", "shiftleft(bigint(version), 32) + number AS place", "line"
    )
    return bloom_prune(lines, line_keys, _LINE_KEY_COLUMNS).distinct()


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, join_fn: Callable, ratio: Fraction
) -> DataFrame:
    """Return the later line of each pair that meets the threshold, comparing actual tokens rather than hashes."""
    earlier_lines = lines.toDF("earlier_key", "earlier_place", "earlier_line")
    pair_texts = join_fn(
        join_fn(pairs, earlier_lines, ["earlier_key", "earlier_place"]),
        lines,
        _LINE_KEY_COLUMNS,
    )
    pair_texts = pair_texts.select(
        *_LINE_KEY_COLUMNS, F.concat_ws("\n", "line", "earlier_line").alias("text")
    )
    return pair_texts.mapInArrow(
        partial(_filter_similar_pairs, ratio=ratio), "key long, place long"
    )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the line keys of rows whose `text` holds two lines with a Jaccard similarity of at least `ratio`."""
    for batch in slice_batches(batches):
        spans = find_words(
            pc.split_pattern(pc.ascii_lower(batch["text"]), "\n").flatten()
        )
        line_idx = offsets_to_row_indices(spans.offsets)
        token_ids = extract_word_bytes(spans).dictionary_encode().indices.to_numpy()
        packed_tokens = np.sort((line_idx >> 1 << 32 | token_ids) << 1 | line_idx & 1)
        line_tokens = packed_tokens[find_run_starts(packed_tokens)] >> 1
        union_tokens = line_tokens[find_run_starts(line_tokens)]
        total_sizes, union_sizes = (
            np.bincount(tokens >> 32, minlength=len(batch))
            for tokens in (line_tokens, union_tokens)
        )
        yield batch.select(_LINE_KEY_COLUMNS).filter(
            (total_sizes - union_sizes) * ratio.denominator
            >= union_sizes * ratio.numerator
        )


def _remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Return `docs` without the lines listed in `removed`."""

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
        nonblank_count = F.size(
            F.filter(
                lines, lambda line: (F.ascii(line) > 32) | line.rlike(WORD_PATTERN)
            )
        )
        return F.struct(text.alias("text"), nonblank_count.cast("long").alias("filled"))

    df = docs.select(F.struct("*").alias("row"), document_key(), text_version())
    # Use a hash join to avoid sorting the texts.
    removed = removed if fits_broadcast(removed) else removed.hint("shuffle_hash")
    df = df.join(removed, ["key", "version"], "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    df = df.withColumn(
        "edit", let(F.split(sanitise_text("row.text"), "\n"), rebuild_text)
    )
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("edit.text"))
    )
    row = row.withField("n_lines", F.col("edit.filled")).withField(
        "removed_lines", F.col("removed")
    )
    return df.select(F.inline(F.array(row)))
