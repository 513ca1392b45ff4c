"""Tests that line deduplication removes the same lines as a brute-force pairwise comparison."""

import random

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    apply_random_edits,
    brute_force_line_dedup,
    random_words,
)
from tests.support import NO_BROADCAST, collect_sorted_rows, shuffle_sizes
from tillwise.llm.line_dedup import dedupe_lines


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build short and long line variants near the similarity threshold, plus small-vocabulary lines with no rare words."""
    rng = random.Random(1)
    base_lines = [random_words(rng, length) for length in (1, 4, 5, 9, 10, 20, 60, 400)]
    small_vocabulary = random_words(rng, 12)
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 4))
        for base in base_lines
        for _ in range(50)
    ]
    lines += [rng.choices(small_vocabulary, k=rng.randrange(12)) for _ in range(400)]
    rng.shuffle(lines)
    return [
        (50 - start, "\n".join(map(" ".join, lines[start : start + 5])))
        for start in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize("threshold, block", [(0.8, 1024), (0.8, 4), (0.55, 16)])
def test_removed_lines_match_brute_force(spark, settings, corpus, threshold, block):
    if block == 4:
        small_batch_config = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
        settings(
            NO_BROADCAST
            | small_batch_config
            | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        )
    result_df = dedupe_lines(
        make_documents(spark, corpus), threshold, rarity_bits=16, block=block
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(corpus, threshold)


def test_edge_case_rows(spark):
    many_lines = "\n".join(f"line{number}" for number in range(70_000))
    long_line = " ".join(map(str, range(100_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c d\n\n \nD C B A a\n\n"),
        (4, "a b c d e\r\nÉ"),
        (5, "é\na b c"),
    ]
    rows += [(6, "x"), (6, "x"), (None, "x\nnew")]
    rows += [
        (7, f"{many_lines}\nline69999"),
        (8, long_line),
        (9, f"kept\n{long_line} end"),
    ]
    result_df = dedupe_lines(make_documents(spark, rows, clashing=True), rarity_bits=20)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_lines",
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (1, None, 0, []),
        (2, "", 0, []),
        (3, "a b c d\n\n \n\n", 2, [3]),
        (4, "É", 2, [0]),
        (5, "é\na b c", 2, []),
        (6, "x", 1, []),
        (6, "x", 1, []),
        (7, many_lines, 70_001, [70_000]),
        (8, long_line, 1, []),
        (9, "kept", 2, [1]),
        (None, "new", 2, [0]),
    ]


def test_empty_table_returns_no_rows(spark):
    assert dedupe_lines(make_documents(spark, []), rarity_bits=16).collect() == []


def test_near_duplicate_lines_avoid_quadratic_shuffle(spark):
    line = " ".join(random_words(random.Random(2), 20))
    with shuffle_sizes(spark) as shuffle_row_counts:
        result_df = dedupe_lines(
            make_documents(
                spark, [(doc_id, f"{line} {doc_id}") for doc_id in range(5000)]
            ),
            rarity_bits=16,
        )
    assert collect_sorted_rows(result_df.filter("text <> ''"), "doc_id") == [(0,)]
    assert max(shuffle_row_counts) <= 5000 * 10


def test_shuffle_size_is_linear_for_multi_block_group(spark, settings):
    """The first line of each block has no match within it, but must not be compared with the entire group."""
    settings(NO_BROADCAST)
    line = " ".join(random_words(random.Random(2), 20))
    docs = make_documents(
        spark, [(doc_id, f"{line} {doc_id}") for doc_id in range(10_000)]
    )
    with shuffle_sizes(spark) as shuffle_row_counts:
        result_df = dedupe_lines(docs, rarity_bits=20, block=32)
    assert collect_sorted_rows(result_df.filter("text <> ''"), "doc_id") == [(0,)]
    assert max(shuffle_row_counts) <= 10_000 * 10


def test_unique_lines_do_not_shuffle_one_row_per_token(spark, settings):
    settings(NO_BROADCAST)
    rng = random.Random(3)
    words = [f"w{number}" for number in range(5000)]
    rows = [(doc_id, " ".join(rng.sample(words, 100))) for doc_id in range(2000)]
    with shuffle_sizes(spark) as shuffle_row_counts:
        result_df = dedupe_lines(make_documents(spark, rows), rarity_bits=16)
    assert collect_sorted_rows(result_df) == [
        (doc_id, text, 1, []) for doc_id, text in rows
    ]
    assert max(shuffle_row_counts) <= len(rows)
