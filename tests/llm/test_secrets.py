"""Tests that detected secret spans match a reference regex search. All credentials are fake."""

import hashlib
import math
import random
import re
import string

import pytest

from tests.llm.support import make_documents
from tests.support import collect_sorted_rows
from tillwise.llm import jobs

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
# Dummy token for tests; not a real credential.
RANDOM_TOKEN = "q7Zp2LxV9mKd4RtY8wBn3HcF"


def find_pattern_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_job_matches_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "secret",
        "ſecret",
        "PASSWD",
        "=",
        ": ",
        '"',
        " ",
        "🍜",
        "é\n",
    ]
    fragments += ["AKIA", "Z7Q2M9X", "0123abcd"]
    texts = [
        "".join(rng.choices(fragments, [1] * 11 + [3] * 3, k=rng.randrange(150)))
        for _ in range(300)
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for text, (_, *counts, digest, actual_spans) in zip(
        texts, collect_sorted_rows(jobs.secret_scan(spark, tmp_path)), strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in find_pattern_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in SECRET_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in actual_spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected_spans
