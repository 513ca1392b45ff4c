"""Tests that each pipeline stage filters the expected documents and that the remaining ones are tokenized."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows
from tillwise.llm.jobs import load_standard_vocabulary
from tillwise.plans.stages import materialize


def test_each_stage_drops_expected_document(spark, sample):
    """All documents, including the toxic example, are synthetic test data."""
    rng = random.Random(1)
    words = [f"w{number}" for number in rng.sample(range(10**6), 400)]
    benchmark_item = next(
        text
        for text in pq.read_table(sample / "benchmark.parquet")["text"].to_pylist()
        if "\n" not in text
    )
    clean_text = " ".join(words[:200])
    # Rewrap the same words into shorter lines to duplicate the document without duplicating any line.
    rewrapped_text = "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, 200, 20)
    )
    rows = [
        (1, clean_text),
        (2, "you stupid worthless idiot, pathetic moron"),
        (3, clean_text),
        (4, f"{clean_text}\nw1 w2"),
    ]
    rows += [(5, rewrapped_text), (6, f"w3 {benchmark_item} w4")]
    rows += [(7, None), (8, ""), (9, "w5"), (9, "w5"), (None, " ".join(words[200:]))]
    docs = make_documents(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    remaining_ids = [doc_id for doc_id, _ in rows]
    schema = docs.dtypes
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (2, 3, 5, 6)):
        docs = materialize(stage(spark, docs, str(sample)))
        remaining_ids.remove(dropped_id)
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ] == remaining_ids
        assert docs.dtypes == schema
    assert collect_sorted_rows(
        docs.filter("doc_id = 4"), "text", "n_chars", "score", "n_lines"
    ) == [("w1 w2", 5, "other", "other")]

    tokenized_rows = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(sample))
    )
    decoded = (
        load_standard_vocabulary()
        .decode(pa.array([token_ids for _, token_ids, _ in tokenized_rows]))
        .to_pylist()
    )
    assert decoded == [
        (text or "").encode() for _, text in collect_sorted_rows(docs, "doc_id", "text")
    ]


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    shutil.copy(sample / "benchmark.parquet", tmp_path)
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(sample / table)[:0], tmp_path / table)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "n_tokens"],
        [],
    )
