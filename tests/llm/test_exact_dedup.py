"""Tests for exact deduplication, which groups documents by their full normalised text."""

import hashlib

import duckdb
from pyspark.sql import functions as F

from tests.llm.support import make_documents
from tests.support import NO_BROADCAST, assert_same_rows, collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.exact_dedup import find_exact_duplicates


def test_job_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    assert_same_rows(
        collect_sorted_rows(jobs.exact_dedup(spark, sample)),
        connection.execute(jobs.EXACT_DUPLICATES_SQL).fetchall(),
    )


def test_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (5, "a  b"),
        (3, "a\t\r\nb"),
        (4, " a b"),
        (6, "A b"),
        (7, "a\xa0b"),
        (2, None),
        (1, ""),
        (None, "a b"),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (9, long_text + "x"),
        (10, long_text + "y"),
        (-11, long_text + "y"),
    ]
    result_df = find_exact_duplicates(make_documents(spark, rows, clashing=True))
    assert collect_sorted_rows(result_df.drop("digest")) == [
        (-11, -11, 2, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, -11, 2, False),
        (None, 3, 3, False),
    ]
    assert (
        result_df.filter("doc_id = 5").first().digest
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_groups_are_exact_despite_hash_collisions_and_skew(spark, settings):
    settings(NO_BROADCAST)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(100 + id % 900)) AS text"
    )
    result_df = find_exact_duplicates(docs, salts=3, digest=F.length)
    groups = docs.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*"))
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size"
    ) == collect_sorted_rows(docs.join(groups, "text").drop("text"))


def test_empty_table_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
