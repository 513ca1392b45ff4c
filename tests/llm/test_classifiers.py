"""Test that the toxicity and quality models generalise to held-out documents and use only text and training labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import CONFLICTING_COLUMNS, make_documents, random_words
from tests.support import collect_sorted_rows
from tillwise.llm import jobs, toxicity
from tillwise.llm.documents import sample_labelled_documents
from tillwise.llm.quality import Ftrl, SparseRows, fit_quality, score_quality
from tillwise.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity_model

MODELS = {
    "toxic": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
}
JOBS = {"toxic": jobs.toxicity, "quality": jobs.quality}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "label, cutoff, rare_class", [("toxic", 0.5, 1), ("quality", 0.3, 0)]
)
def test_held_out_precision_and_recall(spark, data_dir, label, cutoff, rare_class):
    predictions = {
        row.doc_id: row for row in JOBS[label](spark, data_dir / "sf0.1").collect()
    }
    assert (
        len(predictions)
        == pq.read_metadata(data_dir / "sf0.1" / "documents.parquet").num_rows
    )
    for doc_id, held_out, score, predicted in predictions.values():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= cutoff)
        )
    held_out_labels = [
        row
        for row in pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
        if is_held_out(row["doc_id"])
    ]
    true_ids = {row["doc_id"] for row in held_out_labels if row[label] == rare_class}
    predicted_ids = {
        row["doc_id"]
        for row in held_out_labels
        if predictions[row["doc_id"]].predicted == rare_class
    }
    # About 1% of labels are flipped, which alone reduces recall on the minority class by about 8%.
    assert len(true_ids & predicted_ids) >= max(
        0.88 * len(true_ids), 0.95 * len(predicted_ids)
    )


@pytest.mark.parametrize("label", JOBS)
def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, sample, tmp_path, label
):
    labels = pq.read_table(sample / "labels.parquet").to_pylist()
    flipped = [
        row | {label: 1 - row[label]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(sample / "documents.parquet", columns=["doc_id", "text"])[::-1],
        tmp_path / "documents.parquet",
    )
    assert collect_sorted_rows(JOBS[label](spark, tmp_path)) == collect_sorted_rows(
        JOBS[label](spark, sample)
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels where every fourth document contains two synthetic insults."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = random_words(rng, 40) + rng.sample(
            ["blorphead", "blorpface", "snargwit"], 2 * (doc_id % 4 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    docs = make_documents(spark, rows)
    return docs, docs.selectExpr(
        "doc_id", "int(doc_id % 4 = 0) AS toxic", "int(doc_id % 4 > 0) AS quality"
    )


def test_detects_unseen_insult_variant_at_end_of_long_text(examples):
    model = fit_toxicity(*examples)
    benign_text = " ".join(random_words(random.Random(2), 2000))
    scores = model.score(
        pa.array([benign_text, f"{benign_text} BLORPHEADS, snargwits!", ""])
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [False, True, False]


def test_detects_toxic_phrase_of_benign_words_at_any_position():
    # The phrase is synthetic. Every text contains all its words, but only toxic texts have them in order.
    rng = random.Random(3)
    toxic_phrase = "nobody wants your kind here".split()
    vocabulary = random_words(rng, 300)

    def make_text(is_toxic: bool) -> str:
        parts = rng.choices(vocabulary, k=40) + (
            [" ".join(toxic_phrase)] if is_toxic else toxic_phrase
        )
        return " ".join(rng.sample(parts, len(parts)))

    labels = np.arange(400) % 4 == 0
    model = train_toxicity_model(pa.array(map(make_text, labels)), labels)
    predictions = model.score(pa.array(map(make_text, labels))).to_numpy() >= 0.5
    assert (predictions & labels).sum() >= 0.95 * max(predictions.sum(), labels.sum())


@pytest.mark.parametrize("label", MODELS)
def test_handles_edge_case_rows(spark, examples, label):
    fit, score = MODELS[label]
    rows = [
        (1, None),
        (2, ""),
        (3, "blorphead 🍜"),
        (3, "blorphead 🍜"),
        (4, "word " * 500_000),
        (None, "blorphead 🍜"),
    ]
    scored = score(make_documents(spark, rows, clashing=True), model := fit(*examples))
    assert scored.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    scores = [value for _, value in collect_sorted_rows(scored, "doc_id", "score")]
    assert all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[5]
    assert score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("label", MODELS)
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "one class only")]])
def test_fits_on_empty_or_single_class_data(spark, label, rows):
    fit, score = MODELS[label]
    model = fit(
        make_documents(spark, rows),
        make_documents(spark, rows).selectExpr("doc_id", f"0 AS {label}"),
    )
    assert (
        0 <= score(make_documents(spark, [(1, "any text")]), model).first().score <= 0.5
    )


def test_sample_is_bounded_and_skips_null_and_conflicting_labels(spark):
    docs = make_documents(
        spark,
        [*((doc_id, "short") for doc_id in (1, 1, 2, 3, 4, None)), (5, "far too long")],
    )
    labels = spark.sql(
        "VALUES (1, 1), (1, 1), (2, 0), (2, 1), (3, NULL), (4, 0), (5, 1), (6, 1), (NULL, 1) AS (doc_id, good)"
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels, "good", 10, 5)
    ) == [(1, 1, "short"), (4, 0, "short")]
    assert sample_labelled_documents(docs, labels, "good", 2, 100).count() == 2


def test_ftrl_learns_predictive_feature_and_zeroes_noise_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=500)
    features = np.column_stack([labels, rng.integers(2, 1000, size=500)]).ravel()
    weights = Ftrl(l1=1.0).fit(
        SparseRows(features, np.ones(1000), np.arange(0, 1001, 2)), labels, 1000
    )
    assert weights[0] < -3 and weights[1] > 3 and not weights[2:].any()


def test_cached_training_words_skip_compression_and_give_same_savings(monkeypatch):
    # The insult is synthetic.
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 40) + ["grumblewort", str(n)] * (n % 4 == 0))
        for n in range(80)
    ]
    model = train_toxicity_model(pa.array(texts), np.arange(80) % 4 == 0)
    words = toxicity.TextWindows.of(pa.array([*texts, "grumbleworts"]))
    trained = model.dictionaries[0]
    uncached_savings = toxicity.CompressionDictionaries(
        trained.toxic, trained.ordinary
    ).savings(words)
    original_compressed_sizes = toxicity._compressed_sizes
    batch_sizes = []

    def spy_compressed_sizes(windows, *args):
        batch_sizes.append(len(windows))
        return original_compressed_sizes(windows, *args)

    monkeypatch.setattr(toxicity, "_compressed_sizes", spy_compressed_sizes)
    assert (
        uncached_savings.any()
        and trained.savings(words).tolist() == uncached_savings.tolist()
    )
    assert batch_sizes == [1, 1]
