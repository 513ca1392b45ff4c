"""Small synthetic test corpora and brute-force reference implementations of the similarity operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "version",
    "score",
    "digest",
    "count",
    "size",
    "leak",
    "n_lines",
    "secrets",
    "ids",
    "a.b",
)


def make_documents(spark, rows: list[tuple], clashing: bool = False) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return docs.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ka lo mi ne su ta ré bü den gar pol vin".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with up to `n_edits` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(len(words) < 2, 1)
        )
    return words


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def is_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def brute_force_components(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if component[left] != component[right] and is_similar(
            shingles[left], shingles[right], threshold
        ):
            smaller, larger = sorted((component[left], component[right]))
            component = {
                doc_id: smaller if label == larger else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def brute_force_line_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        token_sets = [frozenset(split_words(line)) for line in lines]
        for line_number, tokens in enumerate(token_sets):
            if any(
                is_similar(tokens, other, threshold)
                for other in seen
                if not tokens.isdisjoint(other)
            ):
                removed.append(line_number)
            seen.add(tokens)
        deduped_text = text and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results.append((doc_id, deduped_text, sum(map(bool, token_sets)), removed))
    return results
