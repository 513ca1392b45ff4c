"""From raw documents to training tokens, in five stages.

Each stage consumes the full output of the previous one. All but the last return the columns of `documents`. Null
text is treated as empty and passes every filter, and an empty table produces an empty result. The filters pass
extra columns through unchanged, regardless of their names or null values.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.decontamination import decontaminate
from tillwise.llm.documents import is_held_out, read_table
from tillwise.llm.jobs import TOXICITY_THRESHOLD, load_standard_vocabulary
from tillwise.llm.line_dedup import dedupe_lines
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.llm.toxicity import fit_toxicity, score_toxicity
from tillwise.plans.stages import IterationCheckpointer
from tillwise.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents.

    Rows are scored on text alone, so null and duplicate ids have no effect. A row scoring exactly the threshold is dropped.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines are all removed.

    The first occurrence by id and line number is kept, with null ids ordered last. Rows with the same id and
    text get the same edits. `n_chars` is recomputed when the text changes.
    """
    deduped = dedupe_lines(
        docs.select(
            F.struct("*").withField("text", F.lit("")).alias("rest"), "doc_id", "text"
        )
    )
    n_removed = F.size("removed_lines")
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(n_removed > 0, length).otherwise(F.col("rest.n_chars"))
        )
    return (
        deduped.filter((n_removed == 0) | (n_removed < F.col("n_lines")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.8.

    All rows with that id are kept. A row with a null id is kept only if none of its near-duplicates has an id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names and units.

    Rows with a null or duplicate id are evaluated on their own text. An empty benchmark drops nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each `doc_id` with its token `ids` and token count, `n_tokens`.

    Emits one row per input row, regardless of id. Null or empty text has no tokens, and other columns are dropped.
    """
    return bpe.encode(docs, load_standard_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, checkpointing each result to the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source).write.parquet(
        arguments.target
    )
