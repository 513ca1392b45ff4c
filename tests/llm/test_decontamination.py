"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import CONFLICTING_COLUMNS, make_documents, random_words
from tests.support import NO_BROADCAST, collect_sorted_rows
from tillwise.llm import decontamination, jobs
from tillwise.llm.decontamination import decontaminate, find_contamination

QUESTION_TEMPLATE = "{0} walks {3} {5} and {1} walks {4} {5}. How many {6} more than {1} does {2} walk if both rest {7} times?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Mary", "Tom", 12, 5, "miles", "miles", "two"
)
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (8, "name the largest moon of neptune"),
    (1, None),
    (2, ""),
    (3, "1 2 3 4 5 6 7 8 9"),
]
INSTRUCTION_TEMPLATE = "now let {0} answer all {2} questions below and give {1} at most {2} points for each one"

CASES = {
    "verbatim": (f"Here it is: {ORIGINAL_QUESTION} Enjoy.", (7, True)),
    "in capitals and without punctuation": (
        ORIGINAL_QUESTION.upper().replace(".", "").replace(" ", "\n "),
        (7, True),
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Ana Lucía", "Bo", "Ana Lucía", "1,200.5", "nine", "km", "km", 4
        ),
        (7, False),
    ),
    "one name for two people": (
        QUESTION_TEMPLATE.format("Ana", "Ana", "Ana", 1, 2, "km", "km", 4),
        None,
    ),
    "two names for one person": (
        QUESTION_TEMPLATE.format("Ana", "Bo", "Cy", 1, 2, "km", "km", 4),
        None,
    ),
    "units that disagree": (
        QUESTION_TEMPLATE.format("Ana", "Bo", "Ana", 1, 2, "km", "hours", 4),
        None,
    ),
    "a short item": ("Quiz! Name the largest moon of Neptune.".lower(), (8, True)),
    "at the end of a long text": (
        "filler words here " * 50_000 + ORIGINAL_QUESTION,
        (7, True),
    ),
    "a few words in common": (
        "Ed walks 3 km and Flo walks 4 km, then they have tea.",
        None,
    ),
    "only numbers": ("1 2 3 4 5 6 7 8 9", None),
    "empty": ("", None),
    "null": (None, None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_documents(spark, BENCHMARK_ITEMS, clashing=True).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.fixture(scope="module")
def leaks(spark, benchmark) -> dict:
    result_df = find_contamination(
        make_documents(
            spark, [(n, text) for n, (text, _) in enumerate(CASES.values())], True
        ),
        benchmark,
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "contaminated"]
    return dict(
        zip(
            CASES,
            collect_sorted_rows(result_df, "doc_id", "contaminated", "leak"),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_leaks(leaks, case):
    _, is_contaminated, leak = leaks[case]
    assert (leak and (leak.item_id, leak.verbatim)) == CASES[case][1]
    assert is_contaminated == (leak is not None)


def test_detects_short_question_with_changed_pronouns_and_multiword_numbers(spark):
    format_question = (
        "{} has {} apples. {} gives {} to {}. How many apples does {} have left?".format
    )
    counting_item = "Count one, two, three and stop when you reach sixty-four."
    items = make_documents(
        spark,
        [(1, format_question("Tom", 5, "He", 2, "Mary", "he")), (2, counting_item)],
    )
    numbers = [
        "twenty-one",
        "Twenty One",
        "two hundred and five",
        "3 million",
        "one thousand six hundred ninety-nine",
    ]
    texts = [
        format_question("Ana", 7, "She", 3, "Bo", "she"),
        *(format_question("Ed", 7, "He", n, "Bo", "he") for n in numbers),
    ]
    texts += [
        "COUNT ONE TWO THREE AND STOP WHEN YOU REACH SIXTY\n FOUR",
        format_question("Ana", 7, "She", 3, "Ana", "she"),
    ]
    result_df = find_contamination(
        make_documents(spark, list(enumerate(texts))),
        items.withColumnRenamed("doc_id", "item_id"),
    )
    leaks = [
        leak and tuple(leak)
        for _, leak in collect_sorted_rows(result_df, "doc_id", "leak")
    ]
    assert leaks == [(1, 16, False)] * 6 + [(2, 10, True), None]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark, benchmark):
    docs = make_documents(
        spark,
        [
            (doc_id, text)
            for doc_id in (1, None)
            for text in (ORIGINAL_QUESTION, "clean", "clean")
        ],
    )
    assert (
        collect_sorted_rows(decontaminate(docs, benchmark))
        == [(1, "clean")] * 2 + [(None, "clean")] * 2
    )


def test_detects_frequent_item_with_broadcast_disabled(spark, settings, benchmark):
    settings(NO_BROADCAST)
    cases = [
        CASES[case] for case in ("verbatim", "other values", "units that disagree")
    ] * 200
    result_df = find_contamination(
        make_documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]),
        benchmark,
    )
    expected = [(n, *(leak or (None, None))) for n, (_, leak) in enumerate(cases)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "leak.item_id", "leak.verbatim")
        == expected
    )


def test_shared_instruction_avoids_all_pairs_alignment(spark, monkeypatch):
    rng = random.Random(1)
    row_counts = []
    original_align = decontamination._aligned
    bodies = [" ".join(random_words(rng, 10 + n % 30)) for n in range(300)]
    item_instruction = INSTRUCTION_TEMPLATE.format("Tom", "Tom", 3)
    doc_instruction = INSTRUCTION_TEMPLATE.format("Ana", "Ana", 5)
    items = make_documents(
        spark, [(n, f"{body} {item_instruction}") for n, body in enumerate(bodies)]
    )

    def align_and_count(*args):
        aligned_df = original_align(*args)
        row_counts.append(aligned_df.count())
        return aligned_df

    monkeypatch.setattr(decontamination, "_aligned", align_and_count)
    docs = make_documents(
        spark, [(n, f"page {n} says {doc_instruction}") for n in range(300)]
    )
    result_df = find_contamination(docs, items.withColumnRenamed("doc_id", "item_id"))
    token_count = len(item_instruction.split())
    assert (
        collect_sorted_rows(result_df, "leak.item_id", "leak.tokens", "leak.verbatim")
        == [(0, token_count, False)] * 300
    )
    assert row_counts[0] <= 300 * token_count


def test_common_window_optimization_matches_exhaustive_alignment(
    spark, settings, monkeypatch
):
    rng = random.Random(2)
    names = ["Tom", "Mary", "Ana"]
    templates = [
        " ".join(
            random_words(rng, 4)
            + ["{}"]
            + random_words(rng, 3)
            + ["{}"]
            + random_words(rng, n)
        )
        for n in range(1, 7)
    ]

    def generate_text(name_choices: list[str]) -> str:
        sampled_templates = rng.sample(templates, rng.randint(1, 3))
        return " ".join(
            template.format(*rng.choices(name_choices, k=2))
            for template in sampled_templates
        )

    items = make_documents(
        spark, [(n, generate_text(names[:2])) for n in range(30)]
    ).withColumnRenamed("doc_id", "item_id")
    docs = make_documents(
        spark, [(n, generate_text([*names[2:], "Bo", "Cy"])) for n in range(300)]
    )

    def collect_matches(max_rare_occurrences: int) -> list[tuple]:
        monkeypatch.setattr(decontamination, "_RARE_PLACES", max_rare_occurrences)
        return collect_sorted_rows(
            find_contamination(docs, items),
            "doc_id",
            "contaminated",
            "leak.tokens",
            "leak.verbatim",
        )

    exhaustive_matches = collect_matches(10**6)
    assert {row[1] for row in exhaustive_matches} == {True, False}
    settings(NO_BROADCAST)
    assert collect_matches(1) == exhaustive_matches


def test_empty_tables(spark, benchmark):
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
    assert collect_sorted_rows(
        decontaminate(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        )
    ) == [(1, ORIGINAL_QUESTION)]


def test_job_flags_only_documents_containing_benchmark_items(spark, sample):
    items = pq.read_table(sample / "benchmark.parquet")["text"].to_pylist()
    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    expected = sorted(
        (row["doc_id"], any(item in row["text"] for item in items)) for row in rows
    )
    assert (
        collect_sorted_rows(
            jobs.benchmark_decontamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )
