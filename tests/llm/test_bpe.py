"""Test that encoding matches a reference tokenizer regardless of chunking, and decoding restores the original bytes."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents
from tests.support import sort_rows, collect_sorted_rows
from tillwise.llm import bpe, jobs
from tillwise.llm.vocabulary import Vocabulary

FRAGMENTS = ["the", "  ", "'s", "'ll", *"a \n\t'le7２!é中🍜\x1c\x85\xa0"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return jobs.load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.PRE_TOKENISE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(FRAGMENTS + ["ab" * 40, "=" * 70])).map("".join)
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, texts):
    ids = vocabulary.encode(bpe.pre_tokenise(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("chunk_chars, overlap", [(8, 8), (23, 9), (100, 40)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, expected, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    pieces = [
        fragment * repeats
        for fragment in FRAGMENTS
        for repeats in (1, 1, 1, 1, 2, 3, 11, 50)
    ]
    rows = [
        (doc_id, "".join(rng.choices(pieces, k=rng.randrange(80))))
        for doc_id in range(200)
    ]
    actual = bpe.encode(make_documents(spark, rows), vocabulary, chunk_chars, overlap)
    assert collect_sorted_rows(actual) == [
        (doc_id, expected(text)) for doc_id, text in rows
    ]


def test_handles_edge_case_rows(spark, vocabulary, expected):
    long_text = "It's a long text, with 123 numbers  and 🍜.\n" * 20_000
    rows = [(1, None), (2, ""), (None, "<|endoftext|>")]
    rows += [
        (3, long_text),
        (3, long_text),
        (3, long_text + "!"),
        (None, long_text),
        (4, "z" * 70_000),
    ]
    actual = bpe.encode(make_documents(spark, rows, clashing=True), vocabulary)
    actual = actual.withColumn("bytes", bpe.decode("ids", vocabulary))
    assert collect_sorted_rows(actual) == sort_rows(
        (doc_id, expected(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    assert bpe.encode(make_documents(spark, []), vocabulary).collect() == []


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[50_256]]))


def test_round_trip_job_returns_digests_of_ids_and_text(spark, sample, expected):
    def compute_digests(text: str) -> tuple:
        ids = expected(text)
        return len(ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )

    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, sample)) == sort_rows(
        (row["doc_id"], *compute_digests(row["text"])) for row in rows
    )
